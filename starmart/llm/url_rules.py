"""Allow or block pages by their url, with a trie of rules.

A rule is a host and the start of a path, such as ``example.org/news/``; it covers the host and all
its subdomains.  The trie runs over the host's labels from right to left, then over the path's
segments, of which the last may be cut short.  Among all rules on a url's way through the trie, the
longest decides, whether it allows or blocks.

Each executor holds the trie, so its rules are limited in size.  Larger lists stay a table, which
``judge_urls_by_table`` joins with the starts of every url; both ways give the same verdicts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import stage

MAX_RULE_BYTES = 50_000_000  # of all rules together, as each executor holds the trie
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


class Node:
    __slots__ = ("labels", "paths", "segments", "starts")

    def __init__(self) -> None:
        self.labels: dict[str, Node] = {}
        self.paths: Node | None = None
        self.segments: dict[str, Node] = {}
        self.starts: dict[str, tuple[str, str]] = {}


def build_trie(allow: Iterable[str], block: Iterable[str]) -> Node:
    """A trie of rules ``host/path``.  A rule in both lists blocks."""
    root, size = Node(), 0
    for verdict, rules in (("allow", allow), ("block", block)):
        for rule in rules:
            size += len(rule.encode())
            if size > MAX_RULE_BYTES:
                raise ValueError(f"rules take over {MAX_RULE_BYTES} bytes; use judge_urls_by_table for larger lists")
            host, slash, path = rule.partition("/")
            if not slash or not host:
                raise ValueError(f"a rule needs a host and a path: {rule!r}")
            node = root
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.labels.setdefault(label, Node())
            node.paths = node = node.paths or Node()
            *whole, last = path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, Node())
            node.starts[last] = (rule, verdict)
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A to Z in lower case, and path.  Both are empty for a null or a url without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def judge(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule that fits, with its verdict."""
    found, node = [], root
    segments = path.split("/")[1:]
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        at = node.paths
        for segment in segments:
            if at is None:
                break
            found += [rule for start, rule in at.starts.items() if segment.startswith(start)] if len(at.starts) <= len(segment) else [at.starts[segment[:n]] for n in range(len(segment) + 1) if segment[:n] in at.starts]
            at = at.segments.get(segment)
    return max(found, key=lambda rule: len(rule[0]), default=None)


def judge_urls(pages: DataFrame, allow: Iterable[str], block: Iterable[str], otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of every page.

    Other columns are ignored, and rows are judged one by one, so repeats stay.  The rules live in a
    trie on every executor, limited to ``MAX_RULE_BYTES``.  A url that no rule fits, a null or
    broken one among them, has a null rule and the verdict ``otherwise``.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(allow, block))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = [split_url(url) for url in batch["url"].to_pylist()]
            rules = [judge(trie.value, host, path) or (None, otherwise) for host, path in urls]
            columns = [[u[0] for u in urls], [u[1] for u in urls], [r[0] for r in rules], [r[1] for r in rules]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], *(pa.array(c, pa.string()) for c in columns)], ["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(judged, "page_id long, host string, path string, rule string, verdict string")


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def judge_urls_by_table(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The result of :func:`judge_urls` for any number of rules, as a table with ``rule`` and ``verdict``.

    Each distinct url is joined first with the rules' hosts, which say how long the paths of their
    rules are, and then with the rules themselves, by host and by the start of its own path of each such
    length.  Null rules are ignored, a rule listed twice counts once, and one that is both allowed and blocked blocks.
    """
    host, path = F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")
    broken = F.raise_error(F.concat(F.lit("a rule needs a host and a path: "), "rule"))
    checked = F.when(F.col("rule").rlike("^[^/]+/"), _lower(host)).otherwise(broken)
    # "block" is the larger word, so it wins within a pair of host and path.
    ruled = stage(
        rules.where("rule is not null").select(checked.alias("site"), path.alias("start"), "rule", "verdict")
        .groupBy("site", "start").agg(F.max(F.struct("verdict", "rule")).alias("found")),
        "rules",
    )
    sites = ruled.groupBy("site").agg(F.collect_set(F.length("start")).alias("lengths"))
    deepest = ruled.agg(F.max(F.size(F.split("site", "\\.")))).first()[0] or 0

    rest = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END")
    asked = F.regexp_extract(rest, "^[^?#]*", 0)
    urls = pages.select("url").where("url is not null").distinct().select("url", asked.alias("asked"))
    urls = urls.select("url", _lower(F.substring_index("asked", "/", 1)).alias("host"), F.expr("substring(asked, length(substring_index(asked, '/', 1)) + 1)").alias("path"))
    urls = stage(urls, "urls")
    labels = F.least(F.size(F.split("host", "\\.")), F.lit(deepest))
    above = urls.where(labels > 0).withColumn("labels", F.explode(F.sequence(F.lit(1), labels)))
    above = above.withColumn("site", F.expr("substring_index(host, '.', -labels)")).join(sites, "site")
    starts = above.withColumn("n", F.explode("lengths")).where(F.col("n") <= F.length("path"))
    starts = starts.select("url", "site", F.expr("substring(path, 1, n)").alias("start"))
    # Of two rules of one length, the one for the shorter host decides, as in the trie.
    order = F.struct(F.length("found.rule"), -F.length("site"))
    decided = starts.join(ruled, ["site", "start"]).groupBy("url").agg(F.max_by("found", order).alias("found"))
    judged = urls.join(decided, "url", "left")
    return (
        pages.select("page_id", "url").join(judged, "url", "left")
        .select("page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
    )
