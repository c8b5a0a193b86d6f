"""Column expressions over raw wiki records and link bodies.

Every function here builds a Spark ``Column`` out of built-in functions, so
the work stays inside the JVM and inside whole-stage code generation where
Spark supports it.  Nothing here touches a DataFrame; the table jobs in
``taxolink.operators`` combine these expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxolink.functions import patterns as P


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def has_non_ascii(raw) -> Column:
    """True when the text holds any character above U+007F.

    In UTF-8 exactly those characters take more than one byte, so the test
    compares the byte length with the character length instead of scanning
    with a pattern.
    """
    c = _col(raw)
    return F.octet_length(c) != F.length(c)


def has_keyword(raw, keyword: str = P.KEYWORD) -> Column:
    """True when ``keyword`` occurs anywhere, ASCII letters compared without case."""
    return _col(raw).rlike(P.keyword_pattern(keyword))


def last_title(raw) -> Column:
    """Text of the last complete ``<title>…</title>`` element, else ''.

    Nothing is trimmed or decoded.
    """
    titles = F.regexp_extract_all(_col(raw), F.lit(P.TITLE), F.lit(1))
    return F.coalesce(F.try_element_at(titles, F.lit(-1)), F.lit(""))


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 only."""
    return F.trim(_col(c))


def has_namespace_marker(title, markers=P.NAMESPACE_MARKERS) -> Column:
    """True when the title contains any marker at any position, case kept."""
    cond = F.lit(False)
    for m in markers:
        cond = cond | _col(title).contains(m)
    return cond


def sections(raw, heading: str = P.NAVIGATION_HEADING, full: bool = False) -> Column:
    """All sections with ``heading``, heading text included, in order."""
    pattern = P.full_section_pattern(heading) if full else P.section_pattern(heading)
    return F.regexp_extract_all(_col(raw), F.lit(pattern), F.lit(0))


def links(text) -> Column:
    """All ``[[…]]`` bodies of a text in order, repeats and empty bodies kept."""
    return F.regexp_extract_all(_col(text), F.lit(P.LINK), F.lit(1))


def links_of_sections(section_array) -> Column:
    """Link bodies of each section of an array, concatenated in section order."""
    return F.flatten(F.transform(section_array, lambda s: links(s)))


def record_links(
    raw,
    heading: str = P.NAVIGATION_HEADING,
    name_heading: str = P.NAME_HEADING,
    full_sections: bool = False,
    name_links: str = "fallback",
) -> Column:
    """Link bodies a record contributes to the graph, before normalisation.

    The record's navigation-section links come first.  Then, once per Name
    section, either the links of the last navigation section (or of the whole
    record when it has none) -- ``name_links="fallback"`` -- or the links of
    that Name section itself -- ``name_links="own"``.
    """
    if name_links not in ("own", "fallback"):
        raise ValueError(f"name_links must be 'fallback' or 'own', not {name_links!r}")

    def found(of: Column) -> Column:
        nav, names = of["nav"], of["names"]
        if name_links == "own":
            return F.concat(links_of_sections(nav), links_of_sections(names))
        fallback = links(F.when(F.size(nav) > 0, F.element_at(nav, -1)).otherwise(_col(raw)))
        none = F.array().cast("array<string>")
        repeated = F.when(F.size(names) > 0, F.flatten(F.array_repeat(fallback, F.size(names)))).otherwise(none)
        return F.concat(links_of_sections(nav), repeated)

    nav, names = sections(raw, heading, full_sections), sections(raw, name_heading, full_sections)
    return once(F.struct(nav.alias("nav"), names.alias("names")), found)


def normalize_link(link) -> Column:
    """Page id of a link body: every space and colon becomes '_'."""
    return F.translate(_col(link), P.LINK_SEPARATORS, "_" * len(P.LINK_SEPARATORS))


def normalize_links(link_array) -> Column:
    """Normalise every body of an array and drop the empty ones."""
    return F.filter(F.transform(_col(link_array), normalize_link), lambda x: x != F.lit(""))


def parse_decimal(text) -> Column:
    """Finite double of a decimal text, else null.

    Accepts an optional sign, digits with an optional fraction and an
    optional exponent.  Text that overflows to infinity is rejected too.
    """
    t = _col(text)
    value = F.when(t.rlike(P.DECIMAL), t.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(1.7976931348623157e308), value)


def trim_white(c) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return F.trim(_col(c), F.lit(" \t\r"))
