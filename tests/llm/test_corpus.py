"""Corpus operators against plain Python versions, on small rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxolink.llm import (
    decontaminate,
    language_model,
    packing,
    quality,
    repeated_spans,
    similar,
    token_counts,
    token_files,
    token_ids,
    toxicity,
    warc,
)

SPACE = re.compile(r"[\x20\x09-\x0D]+")
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def made_texts():
    """Random words, near copies of one text, exact copies, shared passages and odd rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeü") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ".", "\n", ","]) for _ in range(n))
    base = prose(150).split(" ")
    texts = [prose(rng.randint(1, 300)) for _ in range(30)]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(["New", "x1", "y2", "Éa"])
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0], texts[31], "", None, "   \n\t", "one", "One two", "one TWO", "a\x0bb\x0cc d", "word " * 400, "x" * 50_000]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 7 % 101, t, "word", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n long").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def groups_by_all_pairs(texts):
    """Size of the shingle set and smallest doc_id of the group, for (doc_id, text) with distinct ids."""
    sets = {}
    for i, text in texts:
        w = words(lower(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_near_duplicate_groups_match_all_pairs(docs):
    want = groups_by_all_pairs([(r["doc_id"], r["text"]) for r in docs.collect()])
    found = by_id(similar.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == want
    kept = similar.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {root for _, root in want.values()}


def test_near_duplicates_among_texts_with_a_shared_passage(spark):
    rng = random.Random(11)
    some = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, texts = some(60), []
    for _ in range(40):
        own = some(rng.choice([3, 8, 15, 30, 60, 90]))
        for _ in range(rng.randint(1, 4)):
            copy = list(own)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy + passage[: rng.choice([60, 60, 50, 0])]))
    rows = list(enumerate(texts))
    found = by_id(similar.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == groups_by_all_pairs(rows)


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    a, b = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(40))
    rows = [(7, a), (7, b), (3, a + " end"), (5, b + " end"), (None, a), (None, "only here"), (9, None)]
    found = similar.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda row: tuple(-1 if v is None else v for v in row)
    want = [(7, 36, 3), (7, 36, 5), (3, 37, 3), (5, 37, 5), (None, 36, 3), (None, 1, None), (9, 0, 9)]
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)


def test_quality_counts_and_verdicts(docs):
    found = by_id(quality.quality_report(docs))
    for r in docs.collect():
        text, w = r["text"] or "", words(r["text"])
        runs = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        hit = {i + k for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        got = found[r["doc_id"]]
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"]) == (len(w), sum(map(len, w)), len(hit))
        assert (got["n_dup_lines"], got["n_symbols"]) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert got["base_failed"] == (len(w) < 50 or 100 * len(hit) > 50 * len(w))
    kept = {r["doc_id"] for r in quality.keep_good(docs).collect()}
    assert kept == {i for i, r in found.items() if r["kept"]}


def test_contamination_matches_window_search(spark, docs, texts):
    items = [texts[2][:200], texts[35][20:300], "one", "never seen words", None, "", texts[1]]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(0, items[0])], "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    found = by_id(decontaminate.contamination(docs, benchmark))
    for r in docs.collect():
        w, hit, ids = split(r["text"]), set(), set()
        for i, item in enumerate(items):
            parts = split(item)
            size = min(13, len(parts))
            windows = {tuple(parts[k : k + size]) for k in range(len(parts) - size + 1)} if parts else set()
            for k in range(len(w) - size + 1 if parts else 0):
                if tuple(w[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    ids.add(str(i))
        got = found[r["doc_id"]]
        assert (got["n_words"], got["n_hit"], got["items"]) == (len(w), len(hit), sorted(ids))


def test_dropping_contaminated_texts_sends_no_text_between_executors(docs, texts, spark, monkeypatch):
    benchmark = spark.createDataFrame([(1, texts[2][:200]), (2, "one"), (3, texts[1])], "item_id long, text string")
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    found = by_id(decontaminate.contamination(docs, benchmark))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if not r["n_hit"] or 20 * r["n_hit"] < r["n_words"]}
    # A benchmark too large to be sent to every executor gives the same rows.
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", 0)
    assert by_id(decontaminate.contamination(docs, benchmark)) == found


def test_repeated_passages_keep_the_first_copy(spark):
    passage = "This is the first long sentence of it. Here the second one follows at once. And a third one ends it. "
    rows = [(1, "Start here. " + passage + "End."), (2, passage + "Something of its own."), (3, "Nothing repeated here. At all."), (4, None), (5, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(repeated_spans.without_repeats(df))
    assert [found[i]["text"] for i in (1, 3, 4, 5)] == [rows[0][1], rows[2][1], None, ""]
    assert found[2]["text"] == "Something of its own."
    assert found[2]["removed"] == [0, 1, 2]


def test_repeated_passages_go_wherever_their_sentences_begin_and_end(spark):
    word = lambda i: f"w{i}é"
    one = " ".join(map(word, range(50)))
    two = " ".join(map(word, range(100, 130))) + ". " + " ".join(map(word, range(130, 150)))
    short = " ".join(map(word, range(200, 249)))
    rows = [(1, f"It began so: {one} and went on. Then {two} too. Also {short} of it."), (2, f"Own start {one} own end."), (3, f"{two} is\nknown."), (4, f"Only {short} here.")]
    found = by_id(repeated_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text"] for i in (1, 2, 3, 4)] == [rows[0][1], "Own start own end.", "is\nknown.", rows[3][1]]
    assert [found[i]["removed"] for i in (1, 2, 3, 4)] == [[], [0], [0, 1], []]


def test_repeated_passages_of_short_lines_go(spark):
    lines = "".join(f"Go {i}.\n" for i in range(20))
    rows = [(1, "First.\n" + lines), (2, "Second.\n" + lines + "End of it.")]
    found = by_id(repeated_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (found[1]["text"], found[2]["text"]) == (rows[0][1], "Second.\nEnd of it.")


def test_repeated_passages_match_a_search_of_all_runs(docs):
    """Each text is split into its words with the white space behind them."""
    size, seen, gone = repeated_spans.PASSAGE, {}, {}
    rows = {r["doc_id"]: r["text"] for r in docs.orderBy("doc_id").collect()}
    for i, text in rows.items():
        parts = re.findall(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", text or "")
        w, gone[i] = [words(p)[0] for p in parts], set()
        sentences = re.split(r"(?<=[.!?][\x20\x09-\x0D])|(?<=\n)", text or "")
        starts = np.cumsum([0] + [len(words(x)) for x in sentences])
        runs = [(k, k + size) for k in range(len(w) - size + 1)]
        for k in range(len(sentences) - 2):
            end = next((e for e in range(k + 3, len(sentences) + 1) if sum(map(len, sentences[k:e])) >= 40), None)
            if end and starts[k] < starts[end]:
                runs.append((int(starts[k]), int(starts[end])))
        for start, end in sorted(runs):
            if seen.setdefault(tuple(w[start:end]), (i, start)) != (i, start):
                gone[i] |= set(range(start, end))
        lead = (text or "")[: len(text or "") - len("".join(parts))]
        rows[i] = text and lead + "".join(p for k, p in enumerate(parts) if k not in gone[i])
    assert any(gone.values())
    assert {i: r["text"] for i, r in by_id(repeated_spans.without_repeats(docs)).items()} == rows


@needs_tokenizers
def test_packing_places_every_id_once(docs):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces, windows = defaultdict(dict), defaultdict(list)
    for r in packing.pack(docs, tokenizer("byte_bpe_50k.json")).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        pieces[r["doc_id"]][r["start"]] = ids
        windows[r["sequence_id"]].append((r["offset"], len(ids)))
    for r in docs.collect():
        joined = [i for _, ids in sorted(pieces[r["doc_id"]].items()) for i in ids]
        assert joined == t.encode(r["text"] or "", add_special_tokens=False).ids + [0]
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.WINDOW


def test_division_is_nearly_equal():
    sizes = np.random.default_rng(0).integers(1, 512, 600)
    window = packing.divide_within(sizes, 1024)
    loads = np.bincount(window, weights=sizes)
    assert loads.max() <= 1024 and len(loads) <= 1.03 * sizes.sum() / 1024 + 1


@needs_tokenizers
def test_token_files_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    token_files.write_token_files(docs, f"{scratch}/files", tokenizer("word_bpe_49k.json"))
    found, start = by_id(token_files.read_token_files(spark, f"{scratch}/files")), 0
    for r in docs.orderBy("doc_id").collect():
        ids = t.encode(r["text"] or "", add_special_tokens=False).ids + [token_files.END]
        assert found[r["doc_id"]]["start"] == start
        assert np.frombuffer(found[r["doc_id"]]["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_grammar_reads_any_range():
    ids = np.random.default_rng(1).integers(0, 9, 20_000).astype(np.uint32)
    ids[5000:5200] = 3
    stored = token_files.compress(ids)
    assert len(stored[3]) < len(ids) / 2
    for start, length in ((0, 20_000), (5, 1), (4999, 300), (19_999, 1), (7, 0)):
        assert (token_files.read_range(*stored, start, length) == ids[start : start + length]).all()


def test_trie_counts_equal_plain_search():
    scores = {"▁": -1.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "aba": -3.1, "bab": -4.0}

    def best(word):
        path = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(path[-1][0] + size * token_counts.BYTE, path[-1][1] + size)]
            options += [(path[k][0] + scores[word[k:end]], path[k][1] + 1) for k in range(end) if word[k:end] in scores]
            path.append(max(options, key=lambda o: o[0]))
        return path[-1][1]

    trie = token_counts.TokenTrie(scores)
    for word in ("a", "ab", "abab", "babab", "xaé", "ab" * 60, ""):
        assert trie.count([word, word]) == 2 * best(token_counts.WORD_START + word)


def test_language_model_sums_to_one_and_beats_word_counts(spark, docs):
    model = language_model.train(docs, vocabulary=20)
    lower_order = {r["class"]: 10 ** r["lower"] for r in model.lower.collect()}
    assert sum(lower_order.values()) == pytest.approx(1)
    weight = {r["class"]: 10 ** r["weight"] for r in model.backoff.collect()}
    seen = defaultdict(dict)
    for r in model.pairs.collect():
        seen[r["before"]][r["after"]] = 10 ** r["share"]
    for before, shares in seen.items():
        rest = sum(p for c, p in lower_order.items() if c not in shares)
        if rest > 1e-9:
            assert sum(shares.values()) + weight[before] * rest == pytest.approx(1)
    counts = Counter(w for r in docs.collect() for w in [*words(lower(r["text"])), "\n"])
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    found = by_id(language_model.score(docs, model))
    for r in docs.collect():
        tokens = [*words(lower(r["text"])), "\n"]
        assert found[r["doc_id"]]["n_tokens"] == found[r["doc_id"]]["n_known"] == len(tokens)
        assert found[r["doc_id"]]["base_score"] == pytest.approx(sum(np.log10((counts[w] + 0.1) / total) for w in tokens))
    assert sum(r["score"] for r in found.values()) > sum(r["base_score"] for r in found.values())


def test_language_model_keeps_pairs_of_every_word(spark):
    """More words than any fixed vocabulary of 100,000 holds, the pairs under test among the rarest."""
    common = spark.range(50_001).select("id", F.format_string("a%d b%d a%d b%d", "id", "id", "id", "id"))
    rare = [(60_000 + i, f"y{i} z{i}") for i in range(3)]
    docs = common.union(spark.createDataFrame(rare, "id long, text string")).toDF("doc_id", "text")
    held_out = spark.createDataFrame([(1, "y0 z0"), (2, "y0 z1"), (3, "new z1")], "doc_id long, text string")
    model = language_model.train(docs)
    found = by_id(language_model.score(held_out, model))
    assert model.pairs.count() == 4 * 50_001 + 3 * 3
    assert found[1]["score"] > found[2]["score"] + 1
    assert [found[i]["n_known"] for i in (1, 2, 3)] == [3, 3, 2]


def test_toxicity_finds_words_and_misspellings_on_held_out_texts():
    """Insults here are stand-ins made up for the test."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghi") for _ in range(6)) for _ in range(400)]
    text = lambda bad: " ".join([*rng.choices(vocabulary, k=rng.randint(20, 200)), *bad])
    labels = [i % 4 == 0 for i in range(800)]
    model = toxicity.train([text(["zworkul", "zworkul"] if bad else []) for bad in labels], labels)
    scorer = toxicity.Scorer(model)
    good, bad, misspelt = (scorer.score([text(x) for _ in range(50)]) for x in ([], ["zworkul"] * 2, ["zworkuul"] * 2))
    assert np.median(good) < 0.5 < np.median(bad)
    assert np.median(misspelt) > np.median(good)
    assert ((0 <= scorer.score([None, "", "a"])) & (scorer.score([None, "", "a"]) <= 1)).all()


def test_no_frequent_pair_is_left_in_a_token_block():
    rng = np.random.default_rng(2)
    phrase = rng.integers(0, 50, 700)
    ids = np.concatenate([np.concatenate([phrase, rng.integers(0, 4000, 3)]) for _ in range(60)]).astype("<u4")
    terminals, rules, lengths, symbols = token_files.compress(ids)
    assert Counter(zip(symbols[:-1].tolist(), symbols[1:].tolist())).most_common(1)[0][1] < token_files.FREQUENT
    assert (token_files.expand(terminals, rules, symbols) == ids).all()


def test_toxicity_without_labels_is_even(docs, empty):
    labels = empty.selectExpr("doc_id", "cast(n as int) as label")
    scores = toxicity.score_documents(docs, toxicity.train_on(docs, labels)).collect()
    assert len(scores) == docs.count() and {r["score"] for r in scores} == {0.5}


def test_toxicity_trains_on_the_first_ids_by_hash(spark, docs, monkeypatch):
    seen = {}
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: seen.update(texts=texts, labels=labels))
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 as int) as label")
    toxicity.train_on(docs, labels, 10)
    first = docs.filter("doc_id % 3 < 2").orderBy(F.xxhash64("doc_id")).limit(10).collect()
    assert seen == {"texts": [r["text"] for r in first], "labels": [r["doc_id"] % 3 for r in first]}


def test_toxicity_reads_long_words_to_their_end():
    word = "".join(chr(0x4E00 + i) for i in range(203))
    for length in (1, 4, 5, 39, 40, 41, 44, 45, 76, 77, 203):
        pieces = toxicity.text_words(f"a {word[:length]} b")
        assert (pieces[0], pieces[-1]) == ("a", "b")
        assert max(map(len, pieces)) <= toxicity.PIECE
        size = min(length, 5)
        assert {word[i : i + size] for i in range(length - size + 1)} == {p[i : i + size] for p in pieces[1:-1] for i in range(len(p) - size + 1)}
        assert length > 40 or pieces[1:-1] == [word[:length]]


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "page " * (i % 50)) for i in range(300)] + [(7, None, None)], "page_id long, url string, html string")
    index = warc.file_index(pages, 100)
    good = index.select("file", "offset", F.concat_ws("-", "page_id", "length").alias("record")).cache()
    first = good.orderBy("file", "offset").first()
    bad = good.withColumn("record", F.when((F.col("file") == 1) & (F.col("offset") == 0), "damaged").otherwise(F.col("record")))
    bad = bad.filter(~((F.col("file") == first["file"]) & (F.col("offset") == first["offset"])))
    found = {(r["file"], r["offset"], r["status"]) for r in warc.damaged_records(good, bad).collect()}
    assert found == {(1, 0, "changed"), (0, 0, "missing_right")}
    assert warc.damaged_records(good, good).count() == 0


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        similar.near_duplicates(empty),
        quality.quality_report(empty),
        decontaminate.contamination(empty, benchmark),
        repeated_spans.without_repeats(empty),
        language_model.score(empty, language_model.train(empty)),
    ):
        assert result.count() == 0


@needs_tokenizers
def test_pieces_have_the_ids_of_whole_texts():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        e = token_ids.Encoder(token_ids.read_definition(tokenizer(name)))
        odd = ["", "  ", "a  b\n\n c  ", "x<|endoftext|> y  <|endoftext|>", " \x85 q\xa0\xa0z", "é ́a", "ΑΣ Σας", "don't 12345 \x1ca"]
        ids, lengths = e.encode(odd)
        ends = np.cumsum(lengths)
        for text, end, n in zip(odd, ends, lengths):
            assert ids[end - n : end].tolist() == e._tokenizer.encode(text, add_special_tokens=False).ids


def test_folds_use_the_unsigned_checksum(spark):
    row = spark.range(1000, 1001).select(F.crc32(F.col("id").cast("string")).alias("c")).first()
    assert row["c"] == zlib.crc32(b"1000")
