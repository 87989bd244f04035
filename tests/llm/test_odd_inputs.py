"""Inputs that once took hours, dropped clean documents or clashed with names: all made up here."""

from __future__ import annotations

import random
import time

import pytest

import corpus_pipeline
from starmart.llm import contamination, mixing, warc


@pytest.mark.parametrize("piece", ["<!--", "<a ", "<script>", "<title>", "<a href='", '<a href="x>', "</script ", "<", "<!-- >", "<p <a href=x"])
def test_unclosed_markup_takes_no_longer(piece):
    begin = time.monotonic()
    warc.read_page(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - begin < 10


def test_pages_are_read_in_one_pass():
    page = """<!doctype html><html><head><title> A &lt; B </title><style>p {}</style></head><body>x<!-- <p>no</p> -->y
    <P class="a">One <b>two</b><br/>three</P><a class=q href = "/1?a>b&amp;c">four</a> <a href='/2'>five</a><a href=/3>six</a><a name=n>7</a>
    <script>if (a < b) "</p>"</script > 5 < 6 <noscript>no</noscript><!-- never closed <p>end"""
    text, title, links = warc.read_page(page)
    assert (title, links) == ("A < B", ["/1?a>b&c", "/2", "/3"])
    assert text.split("\n") == ["A < B", "x y", "One two", "three", "four fivesix7", "5 < 6 end"]
    assert warc.read_page("") == ("", None, [])


def test_long_benchmark_items_are_found_in_seconds(spark):
    rng = random.Random(2)
    word = lambda: f"w{int(rng.paretovariate(0.5)) % 3000}"
    item = [word() for _ in range(1000)]
    copy = [w if rng.random() > 0.1 else word() for w in item]
    texts = [[word() for _ in range(2000)] for _ in range(8)] + [copy, [word() for _ in range(50)] + item[300:340]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    begin = time.monotonic()
    rows = {r.doc_id: r for r in contamination.find_benchmark_texts(docs, benchmark).collect()}
    assert time.monotonic() - begin < 60
    assert [i for i, r in rows.items() if r.near_items and i != 9] == [8]
    assert rows[9].n_hit >= 40 and rows[9]["items"] == ["7"] and not any(rows[i].n_hit for i in range(8))


def test_short_benchmark_items_drop_nothing(spark, tmp_path):
    passage = " ".join(f"b{i}" for i in range(12))
    spark.createDataFrame([(1, "yes"), (2, passage), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, f"yes it is {i}") for i in range(20)] + [(20, f"x {passage} y"), (21, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_texts(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 21]


def test_mixture_keeps_columns_of_any_name(spark):
    names = ["mix_weight", "_source", "_blocks", "_all", "_passes", "_s", "_b", "_part", "_row", "tokens", "dealt_by"]
    docs = spark.createDataFrame([(i, "some words " * i, f"s{i % 2}", *range(len(names))) for i in range(9)], ["doc_id", "text", "source", *names])
    rows = mixing.mix_sources(docs, max_repeats=1.5).collect()
    assert {r.doc_id for r in rows} == set(range(9))
    assert all([r[n] for n in names[1:]] == [*range(1, len(names))] and 0 <= r.mix_weight <= 1 for r in rows)
