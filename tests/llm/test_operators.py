"""The training-data operators against brute force, round trips and held-out texts, on rows made up here."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import (
    attention, contamination, language_model, mixing, near_copies, quality, repeats, subwords, token_files, url_rules, vector_search, warc,
)

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, source string, part long, word string"


def made_up_texts() -> list[tuple]:
    """Random texts with passages in common, copies with small changes, and odd rows."""
    rng = random.Random(4)
    words = ["The", "of", "é", "Été", "漢字", "a1", "x-y", *(f"w{i}" for i in range(300))]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(30), text(120)
    rows = [text(rng.randrange(1, 80)) for _ in range(40)]
    rows += [f"{text(9)} {passage}\t{text(12)}" for _ in range(6)] + [base] * 3
    for _ in range(8):
        copy = base.split()
        copy[rng.randrange(120)] = "changed"
        rows.append("  ".join(copy))
    rows += [None, "", " ", "\n\t ", "one", "ONE", text(9000), "same " * 50, "foo  bar x"]
    # The last three columns clash with names the operators use inside, or are null.
    return [(3 * i + 1, t, None if i % 9 == 0 else f"s{i % 3 * (i % 2)}", i, "x") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None, separators: str = "\x20\x09-\x0d") -> list[str]:
    return re.findall(f"[^{separators}]+", text or "")


def test_repeats_match_brute_force(docs, none, texts):
    first, want = {}, {}
    for doc, text, *_ in texts:
        words = split(text)
        for a in range(len(words) - 12):
            first.setdefault(tuple(words[a : a + 13]), doc)
    for doc, text, *_ in texts:
        words = split(text)
        gone = {a + k for a in range(len(words) - 12) if first[tuple(words[a : a + 13])] < doc for k in range(13)}
        want[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want and len(got) == len(want)
    assert all(sum(s.end - s.start for s in r.repeats) == r.n_removed for r in got)
    assert repeats.remove_repeats(none).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_match_brute_force(docs, none, texts, size):
    sets, group = {}, {}
    for doc, text, *_ in texts:
        words = split((text or "").translate(LOWER))
        sets[doc] = {tuple(words[a : a + size]) for a in range(max(1, len(words) - size + 1))} if words else set()
        group[doc] = doc
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = near_copies.near_copies(docs, shingle=size).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == sorted((d, len(s), group[d], group[d] == d) for d, s in sets.items())
    assert near_copies.near_copies(none).count() == 0


def test_large_cells_are_searched_in_blocks(docs, monkeypatch):
    whole = sorted(map(tuple, near_copies.near_copies(docs).collect()))
    monkeypatch.setattr(near_copies, "CELL_DOCS", 2)
    assert sorted(map(tuple, near_copies.near_copies(docs).collect())) == whole


def test_benchmark_texts_match_brute_force(spark, docs, none, texts):
    pick = lambda i, a, b: " ".join(split(texts[i][1])[a:b])
    items = [(1, pick(40, 8, 33)), (2, pick(41, 0, 14) + " other words here"), (10, "ONE"), (3, None), (4, " ."), (5, pick(52, 20, 60)), (1, pick(40, 8, 33))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words_of = lambda t: split((t or "").translate(LOWER), "\x00-\x2f\x3a-\x60\x7b-\x7f")
    want = {}
    for doc, text, *_ in texts:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            sought = words_of(passage)
            size = min(10, len(sought))
            for s in range(len(sought) - size + 1) if size else ():
                for a in range(len(words) - size + 1):
                    if words[a : a + size] == sought[s : s + size]:
                        hit |= set(range(a, a + size))
                        found.add(str(item))
        want[doc] = (len(words), len(hit), sorted(found))
    got = contamination.find_benchmark_texts(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want and len(got) == len(want)
    assert contamination.find_benchmark_texts(none, benchmark).count() == 0
    assert not any(r.n_hit for r in contamination.find_benchmark_texts(docs, benchmark.limit(0)).collect())


def test_near_benchmark_texts_match_brute_force(spark):
    rng = random.Random(8)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 400}"
    items = [[word() for _ in range(n)] for n in (1, 2, 4, 5, 9, 15, 24, 40, 40, 59)]
    texts = []
    for _ in range(150):
        copy = list(rng.choice(items))
        for _ in range(rng.randrange(2 + len(copy) // 3)):
            at = rng.randrange(len(copy) + 1)
            copy[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
        texts.append([word() for _ in range(rng.randrange(30))] + copy + [word() for _ in range(rng.randrange(30))])

    def edits(item, text):
        """Fewest words to change, insert or drop between the item and any passage."""
        row = [0] * (len(text) + 1)
        for i, sought in enumerate(item, 1):
            last, row = row, [i]
            for j, found in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (sought != found)))
        return min(row)

    want = [sorted(str(i) for i, item in enumerate(items) if 5 * edits(item, text) <= len(item)) for text in texts]
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} long, text string") for name, rows in (("doc_id", texts), ("item_id", items))]
    got = {r.doc_id: r.near_items for r in contamination.find_benchmark_texts(*tables).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_token_files_round_trip(spark, docs, none, texts):
    got = token_files.read_tokens(spark, token_files.write_tokens(docs)).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(token_files.os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"), 0
    assert [r.doc_id for r in got] == [t[0] for t in texts]
    for row, (_, text, *_) in zip(got, texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.tokens, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert token_files.read_tokens(spark, token_files.write_tokens(none)).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 10) / 8]) for i in range(90)]
    # Made-up faulty vectors, which take no part.
    faulty = [(100, None), (120, [1.0, None] * 5), (140, [float("nan")] * 10), (160, [float("inf")] * 10), (180, [])]
    vectors = vector_search.whole_numbers(spark.createDataFrame(rows + faulty, "vec_id long, embedding array<float>"))
    got = vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=7).collect()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    want = []
    for q in range(0, 90, 20):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert vector_search.top_k(vectors.limit(0), vectors).count() == 0


def test_mixture_keeps_all_and_meets_its_limit(docs, none, texts):
    rows = [r.asDict() for r in mixing.mix_sources(docs, max_repeats=1.5).collect()]
    assert {r["doc_id"] for r in rows} == {t[0] for t in texts}
    assert max(Counter(r["doc_id"] for r in rows).values()) <= 2
    assert len({(r["doc_id"], r["mix_pass"]) for r in rows}) == len(rows)
    assert mixing.mix_sources(none).count() == 0


def test_sources_weigh_by_subwords_in_any_script(spark):
    rows = [(i, t * 40, s, i, "x") for i, (t, s) in enumerate([("plain words ", "a"), ("漢字かな交じり文", "b"), ("one\n", "c"), ("ภาษาไทย", "b")])]
    tokenizer, tokens = Tokenizer.from_file(token_files.os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"), Counter()
    for _, text, source, *_ in rows:
        tokens[source] += len(tokenizer.encode(text, add_special_tokens=False).ids)
    got = {r.source: r.mix_weight for r in mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), max_repeats=1.0).collect()}
    assert got == pytest.approx({s: n / tokens.total() for s, n in tokens.items()}, rel=1e-6)


def test_exponent_meets_a_target_entropy(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    a = mixing.exponent(totals, None, 1.2)
    weights = np.array([900, 90, 10.0]) ** a
    weights /= weights.sum()
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.2, abs=1e-3)
    assert mixing.exponent(totals, 90.0, None) == 0 and mixing.exponent(totals, 1.0, None) == pytest.approx(1)


def test_longest_url_rule_wins(spark):
    allow, block = ["org/", "a.example.org/x/y"], ["example.org/x/", "example.org/x/yz"]
    urls = {
        "http://EXAMPLE.org/x/1?q": ("example.org/x/", "block"), "https://b.a.example.org/x/yzz#f": ("a.example.org/x/y", "allow"),
        "http://example.org/": ("org/", "allow"), "http://example.org": (None, "allow"), "http://notexample.com/x/": (None, "allow"),
        "http://c.example.org/x/yz/1": ("example.org/x/yz", "block"), "no scheme": (None, "allow"), None: (None, "allow"), "http://": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_rules.judge_urls(pages, allow, block).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == list(urls.values())
    assert (got[0].host, got[0].path) == ("example.org", "/x/1") and (got[7].host, got[7].path) == ("", "")


def test_warc_records_keep_their_source(spark):
    # A made-up page.
    page = "<html><title>T &amp; U</title><script>var p='</p>';</script><p>One <b>two</b></p><a href='/x?a=1&amp;b=2'>three</a></html>"
    pages = spark.createDataFrame([(1, "http://e.test/\r\nx", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    responses = warc.response_records(pages).collect()
    derived = warc.derivatives(warc.response_records(pages)).orderBy("page_id", "warc_type").collect()
    assert [(r.page_id, r.warc_type) for r in derived] == [(i, k) for i in (1, 2, 3) for k in ("conversion", "metadata")]
    source = {r.page_id: r for r in responses}
    for row in derived:
        headers, block = warc.parse_record(bytes(row.record))
        assert headers["WARC-Refers-To"] == row.refers_to == source[row.page_id].record_id
        assert headers["WARC-Payload-Digest"] == source[row.page_id].payload_digest and headers["WARC-Block-Digest"] == warc.digest(block)
    assert warc.parse_record(bytes(derived[0].record))[1].decode() == "T & U\nOne two\nthree"
    assert json.loads(warc.parse_record(bytes(derived[1].record))[1])["links"] == ["/x?a=1&b=2"]


def test_attention_gradient_and_probabilities():
    rng = np.random.default_rng(0)
    inputs = rng.integers(0, attention.CLASSES, (3, attention.HISTORY + attention.BLOCK)).astype(np.uint16)
    inputs[0, :9], inputs[1, 40:] = attention.PAD, attention.PAD
    targets = rng.integers(0, attention.CLASSES, (3, attention.BLOCK)).astype(np.uint16)
    counts = rng.integers(0, 50, 1000)
    vocabulary = attention.Vocabulary.of(counts)
    flat = attention.start(counts, vocabulary).astype(np.float64)

    def loss(w):
        real = inputs[:, attention.HISTORY :] != attention.PAD
        return -(attention.target_scores(attention.unpack(w), inputs, targets) * real).sum() / real.sum()

    gradient = attention.gradient(attention.unpack(flat), inputs, targets)
    for i in rng.integers(0, len(flat), 12):
        step = np.zeros_like(flat)
        step[i] = 1e-4
        assert (loss(flat + step) - loss(flat - step)) / 2e-4 == pytest.approx(gradient[i], abs=1e-6, rel=1e-2)
    assert np.exp(vocabulary.inside[vocabulary.classes == 250]).sum() == pytest.approx(1)
    # The next id's probabilities add up to one, whatever came before.
    ids = np.concatenate([np.append(np.full(40, 7), i) for i in range(1000)])
    logs = attention.log_probabilities(attention.unpack(flat), vocabulary, ids, np.arange(0, len(ids) + 1, 41))
    assert np.exp(logs[40::41]).sum() == pytest.approx(1, abs=1e-4)


def test_attention_learns_from_every_id(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(language_model, "WINDOWS_PER_COPY", 20)
    texts = [np.arange(n, dtype="<u2") % 900 + 1 for n in (1, 31, 32, 33, 500, 2000)]
    batch = pa.RecordBatch.from_arrays([pa.array([t.tobytes() for t in texts])], ["ids"])
    lessons = list(language_model._lessons(iter([batch, batch]), 1000, np.arange(1001)))
    assert [len(inputs) for inputs, _ in lessons[:-1]] == [20] * (len(lessons) - 1)
    predicted = np.concatenate([t[i[:, attention.HISTORY :] != attention.PAD] for i, t in lessons])
    assert sorted(predicted) == sorted(np.concatenate(texts * 2))


def test_copies_count_by_their_windows(spark):
    trained = spark.createDataFrame([([1.0, 0.0], 3), ([5.0, 4.0], 1)], "weights array<double>, windows long")
    assert {r["at"]: r["weight"] for r in language_model._average(trained).collect()} == {0: 2.0, 1: 1.0}


def test_language_model_scores(docs, none, texts):
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.doc_id % 5 != 0).collect()}
    tokens = {doc: [*split((text or "").translate(LOWER)), "\n"] for doc, text, *_ in texts}
    counts = Counter(w for doc, words in tokens.items() if doc % 5 for w in words)
    total = sum(counts.values())
    for doc, words in tokens.items():
        row = got[doc]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (doc % 5 == 0, len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert np.isfinite(row.score) and row.score < 0
    assert language_model.score_texts(none, none.doc_id > 0).count() == 0


def test_quality_network_learns_from_held_in_texts(spark):
    # Made-up labels: shouted texts are bad.
    rng = random.Random(1)
    good = [" ".join(rng.choice(["lorem", "ipsum", "dolor", "sit"]) for _ in range(60)) for _ in range(80)]
    rows = [(i, t if i % 2 else t.upper() + "!!", i % 2) for i, t in enumerate(good)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(0, None), (77, 5)], "doc_id long, quality int")
    net = quality.learn(docs.where("doc_id < 50"), labels)
    got = {r.doc_id: r.score for r in docs.select("doc_id", quality.quality_of(net).alias("score")).collect()}
    assert all((got[i] >= 0.5) == bool(q) for i, _, q in rows if i >= 50)
    assert all(0 <= s <= 1 for s in got.values()) and got[500] == got[501]


def test_quality_network_learns_from_long_texts(spark, monkeypatch):
    # Made-up labels: shouted texts are bad.
    texts = [(i, ("lorem ipsum dolor " if i % 2 else "LOREM IPSUM DOLOR ") * 500) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    net = quality.learn(docs, labels)
    got = {r.doc_id: r.score for r in docs.select("doc_id", quality.quality_of(net).alias("score")).collect()}
    assert net.learned and all((got[i] >= 0.5) == bool(i % 2) for i in range(40))
    assert not quality.learn(docs, labels.where("quality = 1")).learned
    drawn = []
    monkeypatch.setattr(quality, "SAMPLE_BYTES", 20_000)
    monkeypatch.setattr(quality, "train", lambda texts, marks: drawn.extend(marks))
    quality.learn(docs, labels)
    assert Counter(drawn) == {0: 3, 1: 3}


def test_subwords_equal_the_tokenizer(monkeypatch):
    import pyarrow as pa

    encoder = subwords.load(token_files.os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    odd = ["", " ", "a ", "\n\na  b\t\tc \n", "don't  it's 'tis", "x \n y", "漢字 　漢", "\x1c\x1d a\x1cb", "\x85 \x85", "a  b", None, " ", "   \n"]
    for remembered in (subwords.REMEMBERED, 0, subwords.REMEMBERED):
        monkeypatch.setattr(subwords, "REMEMBERED", remembered)
        for texts in (odd, odd[::-1], ["new words", "", *odd]):
            ids, first = subwords.encode(encoder, pa.array(texts))
            for text, a, b in zip(texts, first, first[1:]):
                assert ids[a:b].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
