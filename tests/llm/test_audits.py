"""Source divergence, filter interactions and main texts against plain Python, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pandas as pd
import pytest

from taxolink.llm import divergence, filter_audit
from taxolink.llm.main_text import extract_main_text, main_text

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Sources of uneven size with odd rows: nulls, empty texts, copies and a source without words."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcÄé") for _ in range(rng.randint(1, 3))) for _ in range(120)]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "a", "b", "c", "d", None])
        pick = lambda: rng.choice(words[: rng.choice([5, 60, 120])]) + rng.choice(["", ".", "7", "\x00"])
        rows.append((i, " ".join(pick() for _ in range(rng.randint(0, 40))).title(), lang, source, "x"))
    rows += [(400, None, "en", "silent", "x"), (401, "12 !?", "fr", "only", "x"), (402, "", "fr", "", "x"), rows[3], rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string").repartition(5).cache()


def plain_divergence(rows, min_documents, top):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        lang, found = r["lang"] or "", [lower(w) for w in TERM.findall(r["text"] or "")]
        counts[lang, r["source"] or ""].update(found)
        seen[lang].update(set(found))
    out = []
    utf8 = lambda pair: (-pair[1], pair[0].encode())
    for lang, source in counts:
        kept = [t for t, n in seen[lang].items() if n >= min_documents]
        whole = sum((counts[g] for g in counts if g[0] == lang), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own, all_ = shares(counts[lang, source]), shares(whole)
        f = lambda p, q: (p - q) ** 2 // (p + q)
        pairs = []
        for other in (s for g, s in counts if g == lang and s != source):
            theirs = shares(counts[lang, other])
            pairs.append((other, sum(f(own[t], theirs[t]) for t in kept)))
        terms = [(t, f(own[t], all_[t])) for t in kept if counts[lang, source][t] and own[t] > all_[t]]
        out += [(lang, source, "pair", *x, n) for n, x in enumerate(sorted(pairs, key=utf8), 1)]
        out += [(lang, source, "term", *x, n) for n, x in enumerate(sorted(terms, key=utf8)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("min_documents, top", [(10, 10), (3, 4), (1000, 10)])
def test_divergence_matches_plain_counts(docs, min_documents, top):
    found = divergence.source_divergence(docs, min_documents, top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == plain_divergence(docs.collect(), min_documents, top)


def test_divergence_in_small_portions(docs, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    parts = docs.select("lang", "source", "text").na.fill("").toPandas()
    import pyarrow as pa

    batches = [pa.RecordBatch.from_pandas(parts[i : i + 40], preserve_index=False) for i in range(0, len(parts), 40)]
    counted = pd.concat(b.to_pandas() for b in divergence._count_terms(iter(batches)))
    plain = Counter(lower(w) for t in parts["text"] for w in TERM.findall(t))
    assert counted[counted.term != ""].groupby("term").n.sum().to_dict() == dict(plain)


def test_divergence_of_nothing(docs):
    assert divergence.source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("k", [1, 3, 10])
def test_skyband_keeps_what_fewer_than_k_others_beat(k):
    rng = random.Random(k)
    rows = [(f"t{i}", rng.randint(1, 12), rng.randint(10, 60)) for i in range(1500)]
    beats = lambda a, b: a != b and a[1] >= b[1] and a[2] <= b[2] and a[0] < b[0]
    expected = {b[0] for b in rows if sum(beats(a, b) for a in rows) < k}
    assert set(divergence.skyband(pd.DataFrame(rows, columns=["term", "n", "lang_n"]), k)["term"]) == expected


PROSE = "This paragraph belongs to the article and has a good number of words in it."
PAGES = {
    "semantic": (
        f"<head><title>T</title></head><nav><a href=1>Home</a></nav><article><header><h1>Title</h1></header><p>{PROSE}<br>Next"
        "<p>Be.</p><aside>Offer</aside><table><tr><td>a<td>b</table></article><footer><p>Owner of this site, all rights kept</p></footer>",
        f"Title {PROSE} Next Be. a b",
    ),
    "classes only": (
        f"<body class='has-sidebar'><div class='siteHeader'><h2>My site</h2></div><div id='content'><h1>Title</h1><div><p>{PROSE}</p>"
        f"<p>{PROSE}</p></div><p>Short.</p></div><div class='user-comments'><article><p>{PROSE} No!</p></article></div><div>Since 1999</div>",
        f"Title {PROSE} {PROSE} Short.",
    ),
    "references and markup": ("<p>x &amp; y&nbsp;&#228;<b>b</b>c</p><script>var a = '<p>no</p>';</script><!-- <p>no -->", "x & y äbc"),
    "form around the page": (f"<form><main><p>{PROSE}</p></main><label>Mail</label><select><option>1</select></form>", PROSE),
    "link list": (f"<div><p>{PROSE}</p><ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul></div>", PROSE),
    "no article": ("<nav>Home</nav><div class='cookie-notice'><p>We use cookies</p></div>", ""),
    "cut off": (f"<article><p>{PROSE}</p><p>More <a hre", f"{PROSE} More"),
    "open comment": (f"<p>{PROSE}</p><!-- <p>no", PROSE),
    "declarations": (f"<![if !IE]><p>{PROSE}</p><![endif]><![x[ y", PROSE),
    "plain": ("only   words\n here", "only words here"),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


def test_main_text_of_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + f"<p>{PROSE}</p>") == PROSE
    assert main_text(f"<article>{f'<p>{PROSE}</p>' * 5_000}</article>") == " ".join([PROSE] * 5_000)


def test_main_text_of_a_table(spark):
    rows = [(1, PAGES["semantic"][0], "old"), (2, None, None), (2, None, None), (None, "<p>ä</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "html", "text", "n_chars"]
    texts = sorted((r["page_id"] or 0, r["text"], r["n_chars"]) for r in found.collect())
    assert texts == [(0, "ä", 1), (1, PAGES["semantic"][1], len(PAGES["semantic"][1])), (2, "", 0), (2, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0


FILTERS = "ABCDE"


def plain_interactions(rows, quality, toxic):
    """Every order applied to every document, one after the other."""
    failed = []
    for r in rows:
        text = r["text"] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        key = lambda x: 2**63 - 1 if x["doc_id"] is None else x["doc_id"]
        failed.append(
            {
                "A": len(found) < 100,
                "B": 100 * len(set(found)) < 80 * len(found),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any((x["text"] or "") == text and key(x) < key(r) for x in rows),
            }
        )
    out = {}
    for part in {r["lang"] or "" for r in rows}:
        own = [(r["doc_id"], f) for r, f in zip(rows, failed) if (r["lang"] or "") == part]
        shapley = Counter()
        for order in permutations(FILTERS):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if d[1][letter]]
                fails = sum(f[letter] for _, f in own)
                left = [d for d in left if not d[1][letter]]
                only = sum(f[letter] and sum(f.values()) == 1 for _, f in own)
                lost = [sum(i in marked for i, _ in gone) for marked in (quality, toxic)]
                out[part, "".join(order), step] = (len(left), len(gone), fails - len(gone), only, *lost)
                shapley[letter] += len(gone)
        for (p, order, step), counts in out.items():
            if p == part:
                out[p, order, step] = (*counts, shapley[order[step - 1]])
    return out


def test_filter_orders_match_plain_filters(spark, scratch):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)] + ["ABC", "DEF", "x$", "y|"]
    made = [" ".join(rng.choices(words[: rng.choice([40, 300, 304])], k=rng.choice([3, 90, 100, 130]))) for _ in range(40)]
    made += [None, "", " ", "A" * 50_000, "A" * 50_000]
    ids = rng.sample(range(500), 150)
    rows = [(i, rng.choice(made), rng.choice(["en", "de", None]), "word") for i in ids]
    rows += [(None, made[0], "en", None), (None, made[0], "de", None), rows[4], rows[4], (ids[5], rows[5][1], "fr", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, mask string")
    docs.repartition(6).write.parquet(f"{scratch}/documents.parquet")
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in ids[:80]] + [(None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    chosen = lambda c: {m[0] for m in marks if m[c] == 1 and m[0] is not None}
    masks = filter_audit.count_masks(spark, f"{scratch}/documents.parquet", labels, batches=3)
    found = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.filter_interactions(masks).collect()}
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    expected = plain_interactions(docs.collect(), chosen(1), chosen(2))
    assert {k: tuple(r[n] for n in names) for k, r in found.items()} == expected


def test_filter_orders_of_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    masks = filter_audit.count_masks(spark, f"{scratch}/documents.parquet", labels)
    assert filter_audit.filter_interactions(masks).count() == 0
