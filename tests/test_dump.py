"""Record scans: from dump files and from a table of dump lines."""

import re

import pytest
from fixtures import WIKI_DUMP

from taxolink.sources import dump as D


def brute_force(text):
    """Plain-Python scan of one file's text: (start, raw) per record."""
    out = []
    for m in re.finditer(re.escape(D.START_TAG), text):
        s = m.start()
        e = text.find(D.END_TAG, s + len(D.START_TAG))
        n = text.find(D.START_TAG, s + 1)
        if e >= 0 and (n < 0 or e < n):
            out.append((s, text[s : e + len(D.END_TAG)]))
    return out


# Made-up dump text with the awkward cases: attributes, a doubled bracket,
# an unclosed page followed by another, entities and a record cut off at the end.
ODD = (
    '<m><page><title> A &amp; &#233; </title></page><page id="1"><title>attr</title></page>\n'
    "<<page><title>dbl</title></page>\n\n<page><title>open</title>\n<page><title>next</title>\n</page>\r\n"
    "<page><title>cut</title>"
)


def _lines_df(spark, files, dup=False):
    rows = []
    for name, text in files.items():
        for n, line in enumerate(text.split("\n"), start=1):
            rows.append((name, n, line))
            if dup and n % 3 == 0:
                rows.append((name, n, line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("block_lines", [1, 2, 3, 4096])
def test_lines_scan_matches_brute_force(spark, block_lines):
    files = {"odd.xml": ODD, "pages.xml": WIKI_DUMP, "twice.xml": ODD + "\n" + WIKI_DUMP}
    got = sorted(
        (r["file_name"], r["start"], r["raw"])
        for r in D.records_from_lines(_lines_df(spark, files, dup=True), block_lines=block_lines).collect()
    )
    want = sorted((name, s, raw) for name, text in files.items() for s, raw in brute_force(text))
    assert got == want


def test_odd_text_gives_expected_records():
    assert [raw for _, raw in brute_force(ODD)] == [
        "<page><title> A &amp; &#233; </title></page>",
        "<page><title>dbl</title></page>",
        "<page><title>next</title>\n</page>",
    ]


@pytest.mark.parametrize("max_bytes", [4099, 10007, 128 * 1024 * 1024])
def test_file_scan_independent_of_split_size(spark, scratch, max_bytes):
    pages = [f"<page><title>P{i}</title><text>{'x' * (i % 97)}</text></page>" for i in range(5000)]
    with open(f"{scratch}/dump.xml", "w") as fh:
        fh.write("<mediawiki><siteinfo></siteinfo>\n" + "\n".join(pages) + "\n</mediawiki>\n")
    with open(f"{scratch}/odd.xml", "w") as fh:
        fh.write(ODD)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(max_bytes))
    try:
        got = D.read_tagged_records(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    raws = sorted(r["raw"] for r in got)
    want = sorted(pages + [raw for _, raw in brute_force(ODD)])
    assert raws == want


def test_table_scan_matches_brute_force(spark, data_dir):
    for sf in ("sf0.001", "odd"):
        lines = spark.read.parquet(str(data_dir / sf / "dump_lines.parquet"))
        texts = {}
        for r in lines.orderBy("file_name", "line_no").collect():
            texts.setdefault(r["file_name"], []).append(r["line"])
        want = sorted((f, s, raw) for f, ls in texts.items() for s, raw in brute_force("\n".join(ls)))
        got = sorted((r["file_name"], r["start"], r["raw"]) for r in D.records_from_lines(lines).collect())
        assert got == want
