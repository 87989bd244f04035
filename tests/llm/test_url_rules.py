"""Both ways to judge urls, the trie and the join, against a plain search through all rules."""

from __future__ import annotations

import random

import pytest

from starmart.llm import url_rules

COLUMNS = "page_id long, url string, host string, verdict string"


def plainly(url: str | None, rules: dict[str, str]) -> tuple[str, str, str | None, str]:
    _, found, rest = (url or "").partition("://")
    rest = rest.split("#")[0].split("?")[0] if found else ""
    host, slash, path = rest.partition("/")
    host, path = host.lower(), slash + path
    fitting = []
    for rule in rules:
        site, _, start = rule.partition("/")
        if ("." + host).endswith("." + site.lower()) and path.startswith("/" + start):
            fitting.append((-len(rule), len(site), rule))
    best = min(fitting, default=(0, 0, None))[2]
    return host, path, best, rules.get(best, "allow")


def made_up(seed: int) -> tuple[dict[str, str], list[str | None]]:
    """Random rules and urls over few labels and segments, so that many rules fit one url."""
    rng = random.Random(seed)
    host = lambda: ".".join(rng.choice(["a", "b", "net", "Org"]) for _ in range(rng.randrange(1, 5)))
    path = lambda: "/".join(rng.choice(["", "x", "xy", "é", "news", "1"]) for _ in range(rng.randrange(0, 5)))
    rules = {}
    for _ in range(300):
        rule = f"{host()}/{path()}"
        if rule.lower() not in map(str.lower, rules):
            rules[rule] = rng.choice(["allow", "block"])
    urls = [f"{rng.choice(['http', 'HTTPS'])}://{host()}{rng.choice(['', '/'])}{path()}{rng.choice(['', '?q=/x', '#a/b', '#a?b'])}" for _ in range(600)]
    odd = [None, None, "", "://", "a.net/x", "http://", "http:///x", "http://net.", "http://.net/", "http://a..net/x", "http://" + "a." * 300 + "net/" + "x/" * 3000]
    return rules, urls + odd + urls[:50]


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_and_join_find_the_longest_rule(spark, seed):
    rules, urls = made_up(seed)
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], COLUMNS).repartition(3)
    expected = [(i, *plainly(u, rules)) for i, u in enumerate(urls)]
    allow, block = ([r for r, v in rules.items() if v == verdict] for verdict in ("allow", "block"))
    assert sorted(tuple(r) for r in url_rules.judge_urls(pages, allow, block).collect()) == expected
    table = spark.createDataFrame([*rules.items(), *list(rules.items())[:9], (None, "block")], "rule string, verdict string")
    assert sorted(tuple(r) for r in url_rules.judge_urls_by_table(pages, table).collect()) == expected


def test_no_pages_no_rules_and_rules_in_both_lists(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x", None, None), (1, "http://a.net/x", None, None)], COLUMNS)
    none = spark.createDataFrame([], "rule string, verdict string")
    assert url_rules.judge_urls(pages.limit(0), ["net/"], []).count() == 0
    assert url_rules.judge_urls_by_table(pages.limit(0), none).count() == 0
    unruled = [(1, "a.net", "/x", None, "block")] * 2
    assert [tuple(r) for r in url_rules.judge_urls(pages, [], [], otherwise="block").collect()] == unruled
    assert [tuple(r) for r in url_rules.judge_urls_by_table(pages, none, otherwise="block").collect()] == unruled
    both = spark.createDataFrame([("net/", "block"), ("net/", "allow")], "rule string, verdict string")
    blocked = [(1, "a.net", "/x", "net/", "block")] * 2
    assert [tuple(r) for r in url_rules.judge_urls(pages, ["net/"], ["net/"]).collect()] == blocked
    assert [tuple(r) for r in url_rules.judge_urls_by_table(pages, both).collect()] == blocked


def test_a_rule_needs_host_and_path(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x", None, None)], COLUMNS)
    with pytest.raises(ValueError, match="host and a path"):
        url_rules.judge_urls(pages, ["net"], [])
    with pytest.raises(Exception, match="host and a path"):
        url_rules.judge_urls_by_table(pages, spark.createDataFrame([("net", "block")], "rule string, verdict string")).count()
