"""The link graph built from accepted page records.

The graph is kept as two aggregates rather than as adjacency lists:

* ``pages``: one row per accepted title with the number of its records;
* ``link_counts``: one row per distinct (title, target) pair with the number
  of times the target occurs in the title's links.

Both come from one ``groupBy`` count, which Spark combines map-side before
the shuffle.  A title carried by a large share of the records (re-delivered
copies, several snapshots) therefore shuffles one partial count per task
instead of all its records, and no job ever collects a title's raw link
occurrences into one row.  Adjacency lists, edges and degrees are all derived
from these two tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxolink.functions import patterns as P
from taxolink.functions import text as T
from taxolink.operators.records import accepted_records

INITIAL_RANK = 0.1


def accepted_links(
    records: DataFrame,
    keyword: str = P.KEYWORD,
    normalize_titles: bool = False,
    full_sections: bool = False,
    name_links: str = "fallback",
) -> DataFrame:
    """Accepted records with their normalised, non-empty link targets.

    Keeps every input column except ``raw`` and adds ``title`` and ``links``.
    """
    acc = accepted_records(records, keyword, normalize_titles)
    links = T.normalize_links(T.record_links("raw", full_sections=full_sections, name_links=name_links))
    return acc.withColumn("links", links).drop("raw")


def link_rows(links: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(*by, src, dst): a row per link of (``*by``, title, links), and one with a null target per record."""
    marked = F.concat(F.array(F.lit(None).cast("string")), F.col("links"))
    return links.select(*by, F.col("title").alias("src"), F.explode(marked).alias("dst"))


@dataclass(frozen=True)
class LinkGraph:
    """Pages and link counts of a graph, optionally one graph per ``by`` key."""

    pages: DataFrame  # (*by, id, n_records)
    link_counts: DataFrame  # (*by, src, dst, c)
    by: tuple[str, ...] = ()
    counts: DataFrame | None = None  # both in one table, when built from records

    @classmethod
    def from_links(cls, links: DataFrame, by: tuple[str, ...] = ()) -> "LinkGraph":
        """Build from rows of (``*by``, title, links).

        One aggregate counts both: each record contributes a row with a null
        target (its record count) and a row per link.  The parsed records
        are therefore read once, and both tables share one exchange.
        """
        by = tuple(by)
        counts = link_rows(links, by).groupBy(*by, "src", "dst").agg(F.count(F.lit(1)).alias("c"))
        return cls.from_counts(counts, by)

    @classmethod
    def from_counts(cls, counts: DataFrame, by: tuple[str, ...] = ()) -> "LinkGraph":
        """Split a combined (``*by``, src, dst, c) count table; null dst rows count records."""
        pages = counts.where(F.col("dst").isNull()).select(*by, F.col("src").alias("id"), F.col("c").alias("n_records"))
        link_counts = counts.where(F.col("dst").isNotNull())
        return cls(pages, link_counts, tuple(by), counts)

    def checkpoint(self) -> "LinkGraph":
        """The same graph read back from a reliable checkpoint of its counts."""
        if self.counts is None:
            return LinkGraph(self.pages.checkpoint(), self.link_counts.checkpoint(), self.by)
        return LinkGraph.from_counts(self.counts.checkpoint(), self.by)

    def _keys(self, *names: str) -> list[str]:
        return [*self.by, *names]

    def initial_ranks(self, initial: float = INITIAL_RANK) -> DataFrame:
        """(*by, id, rank, n_records): ``initial`` per accepted record of a title."""
        return self.pages.select(*self._keys("id"), (F.col("n_records") * F.lit(initial)).alias("rank"), "n_records")

    def adjacency(self) -> DataFrame:
        """(*by, id, links) for titles with links: all their links, sorted, repeats kept.

        The list is assembled from distinct (target, count) pairs, so the
        group a title collects is bounded by its distinct targets.
        """
        pairs = self.link_counts.groupBy(*self._keys("src")).agg(
            F.sort_array(F.collect_list(F.struct("dst", "c"))).alias("pairs")
        )
        return pairs.select(
            *self.by,
            F.col("src").alias("id"),
            F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["dst"], p["c"].cast("int")))).alias("links"),
        )

    def graph(self, initial: float = INITIAL_RANK) -> DataFrame:
        """(*by, id, rank, links): every accepted title, with [] when it has no links."""
        empty = F.array().cast("array<string>")
        return (
            self.initial_ranks(initial)
            .join(self.adjacency(), self._keys("id"), "left")
            .select(*self._keys("id"), "rank", F.coalesce("links", empty).alias("links"))
        )

    def edges(self) -> DataFrame:
        """(*by, src, dst): one row per link occurrence, parallel edges and self-loops kept."""
        return per_occurrence(self.link_counts).select(*self._keys("src", "dst"))

    def page_links(self) -> DataFrame:
        """(*by, src, dst, c): link counts without targets that have no page."""
        pages = self.pages.select(*self._keys("id")).withColumnRenamed("id", "dst")
        return self.link_counts.join(pages, self._keys("dst"), "left_semi").select(*self._keys("src", "dst"), "c")

    def out_degrees(self) -> DataFrame:
        """(*by, id, out_degree) for every page; 0 for a page without links."""
        deg = self.link_counts.groupBy(*self._keys("src")).agg(F.sum("c").alias("out_degree"))
        return (
            self.pages.select(*self._keys("id"))
            .join(deg.withColumnRenamed("src", "id"), self._keys("id"), "left")
            .select(*self._keys("id"), F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"))
        )

    def weighted_edges(self) -> DataFrame:
        """(*by, src, dst, c, w) with w = c / out-degree of src.

        The out-degree counts every non-empty link, including links to
        targets that are no page, so score sent there is lost.  It comes from
        partial sums and a join, so the edges of a page with very many links
        need not meet in one task.
        """
        deg = self.link_counts.groupBy(*self._keys("src")).agg(F.sum("c").alias("_deg"))
        return self.link_counts.join(deg, self._keys("src")).withColumn("w", F.col("c") / F.col("_deg")).drop("_deg")

    def in_degrees(self) -> DataFrame:
        """(*by, id, n_links, n_sources, is_page) for every link target."""
        incoming = self.link_counts.groupBy(*self._keys("dst")).agg(
            F.sum("c").alias("n_links"), F.count(F.lit(1)).alias("n_sources")
        )
        pages = self.pages.select(*self._keys("id"), F.lit(True).alias("is_page"))
        return (
            incoming.withColumnRenamed("dst", "id")
            .join(pages, self._keys("id"), "left")
            .select(*self._keys("id"), "n_links", "n_sources", F.coalesce("is_page", F.lit(False)).alias("is_page"))
        )


def per_occurrence(counted: DataFrame) -> DataFrame:
    """Every row of ``counted`` as often as its count ``c`` says, without ``c``."""
    return counted.withColumn("c", F.explode(F.array_repeat(F.lit(True), F.col("c").cast("int")))).drop("c")


def build_link_graph(
    records: DataFrame,
    by: tuple[str, ...] = (),
    keyword: str = P.KEYWORD,
    normalize_titles: bool = False,
    full_sections: bool = False,
    name_links: str = "fallback",
) -> LinkGraph:
    """Filter and parse page records into a :class:`LinkGraph`."""
    links = accepted_links(records, keyword, normalize_titles, full_sections, name_links)
    return LinkGraph.from_links(links, tuple(by))


def duplicate_titles(records: DataFrame) -> DataFrame:
    """Titles carried by two or more accepted records, with where they came from."""
    acc = accepted_records(records)
    return (
        acc.groupBy(F.col("title").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("dump_id").alias("n_dumps"),
            F.count_distinct(F.sha2("raw", 256)).alias("n_texts"),
            F.min("rev_ts").alias("first_rev"),
            F.max("rev_ts").alias("last_rev"),
        )
        .where("n_records >= 2")
    )
