"""Find benchmark texts inside training documents with a positional inverted index.

Every window of a benchmark item has a rarest word, judged by counts over the whole corpus.  The
postings of these words are stored: term, document and position.  Shifted by the word's offset in
the item, a posting says where the item would begin in the document, and there the item is compared
word by word.  Runs of a whole window are exact phrases.

Near copies may have words changed, inserted and dropped.  If an item allows for so many edits, two of
its words more than that are anchors, its rarest ones: two at least are left in any near copy, and
their postings agree on its beginning up to the number of edits.  From such a posting, the edits are
counted to both sides.  That work grows with the cube of an item's length, so an item of 80 words or more is
searched in parts of 40 to 79 words: where a passage needs few edits for the whole item, it needs few for one of them.

Everything is DataFrame operations; no text leaves the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import stage

#: ASCII characters other than digits and lower-case letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PART_WORDS = 40  # least length of the parts of a long item
_NO_EDITS = -2  # of an item whose parts are searched for near copies in its place


def words_of(text: str) -> Column:
    """Words of a text, A to Z in lower case; none for a null."""
    # lower() also changes letters beyond ASCII, so texts with such letters take the slower way.
    plain = F.when(F.col(text).rlike(r"[^\x00-\x7F]"), F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))
    return F.coalesce(F.array_remove(F.split(plain, SEPARATORS), ""), F.array().cast("array<string>"))


def _postings(docs: DataFrame) -> DataFrame:
    return docs.select("row", F.posexplode(words_of("text")).alias("at", "term"))


def rarest_words(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``term``, ``item`` and ``offset`` of each item's anchors.

    ``exact`` marks the rarest word of a window, ``close`` the item's ``edits`` + 2 rarest words.
    """
    places = items.select("item", "edits", "whole", F.posexplode("words").alias("offset", "term"))
    terms = stage(places.select("term").distinct(), "terms")
    counts = _postings(docs).join(terms, "term", "left_semi").groupBy("term").count()
    ranked = places.join(counts, "term", "left").select("item", "edits", "whole", F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term").alias("place"))
    lists = ranked.groupBy("item", "edits", "whole").agg(F.sort_array(F.collect_list(F.struct("place.offset", "place"))).alias("places"))
    firsts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("places") - window + 1))
    rarest = F.transform(firsts, lambda s: F.array_min(F.transform(F.slice("places", s, window), lambda p: p["place"])))
    fewest = F.slice(F.array_sort(F.transform("places", lambda p: p["place"])), F.lit(1), F.col("edits") + 2)
    rarest = F.when(F.col("whole"), F.array_distinct(rarest)).otherwise(F.slice("places.place", 1, 0))
    lists = lists.select("item", rarest.alias("exact"), fewest.alias("close"))
    anchors = lists.select("item", "exact", "close", F.explode(F.array_union("exact", "close")).alias("place"))
    return anchors.select("item", "place.term", "place.offset", F.array_contains("exact", F.col("place")).alias("exact"), F.array_contains("close", F.col("place")).alias("close"))


def _in_parts(items: DataFrame) -> DataFrame:
    """Items with ``edits``, the most that a near copy needs; parts of long ones, not ``whole``, stand for them there."""
    count = F.greatest(F.lit(1), F.call_function("div", F.size("words"), F.lit(PART_WORDS)).cast("int"))
    border = lambda i: F.call_function("div", i * F.size("words"), count).cast("int")
    parts = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice("words", border(i) + 1, border(i + 1) - border(i)))
    long = items.where(F.size("words") >= 2 * PART_WORDS)
    return (
        items.withColumn("whole", F.lit(True)).withColumn("long", F.size("words") >= 2 * PART_WORDS)
        .unionByName(long.select("item_id", F.explode(parts).alias("words"), F.lit(False).alias("whole"), F.lit(False).alias("long")).distinct())
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _covered(words: Column, sought: Column, start: Column, window: int) -> Column:
    """Positions of the document's words that belong to whole windows of an item that begins at ``start``."""
    skipped = F.greatest(-start, F.lit(0))
    first = start + skipped
    length = F.least(F.size(sought) - skipped, F.size(words) - first)
    same = F.zip_with(F.slice(words, first + 1, length), F.slice(sought, skipped + 1, length), lambda a, b: a == b)
    size = F.least(F.lit(window), F.size(sought))
    starts = F.when(length >= size, F.sequence(F.lit(0), length - size)).otherwise(F.array().cast("array<int>"))

    def judged(same: Column) -> Column:
        whole = F.filter(starts, lambda s: ~F.array_contains(F.slice(same, s + 1, size), False))
        return F.array_distinct(F.flatten(F.transform(whole, lambda s: F.sequence(first + s, first + s + size - 1))))

    return _once(same, judged)


def _letters(words: Column, sought: Column) -> Column:
    """A string with one letter per word: the word's place in the item, or a common letter for all other words."""
    codes = F.transform(words, lambda w: F.lpad(F.hex(F.array_position(sought, w) + 0x10000), 8, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-32")


def _is_close(words: Column, item: Column, place: Column) -> Column:
    """Whether a passage around an anchor's place turns into the item by its number of edits at most."""
    edits, at, offset = item["edits"], place["at"], place["offset"]
    before = F.least(at, offset + edits)
    rest = F.size(item["words"]) - offset - 1
    after = F.least(F.size(words) - at - 1, rest + edits)

    def fewest(sought: Column, least: Column, most: Column, passage: Callable[[Column], Column]) -> Column:
        lengths = F.sequence(F.least(F.greatest(least, F.lit(0)), most), most)
        counts = F.transform(lengths, lambda n: F.call_function("levenshtein", sought, passage(n), edits))
        return F.array_min(F.filter(counts, lambda n: n >= 0))  # null if all need more edits

    def judged(text: Column) -> Column:
        left = fewest(F.substr(item["letters"], F.lit(1), offset), offset - edits, before, lambda n: F.substr(text, before - n + 1, n))
        right = fewest(F.substr(item["letters"], offset + 2, rest), rest - edits, after, lambda n: F.substr(text, before + 2, n))
        return F.coalesce(left <= edits, F.lit(False)) & F.coalesce(left + right <= edits, F.lit(False))

    return _once(_letters(F.slice(words, at - before + 1, before + 1 + after), item["words"]), judged)


def _neighbours(places: Column, edits: Column) -> Column:
    """Places, by ascending start, that have another one within the number of edits."""
    near = lambda a, b: F.coalesce(F.abs(a["start"] - b["start"]) <= edits, F.lit(False))
    return F.filter(places, lambda p, i: near(p, F.get(places, i - 1)) | near(p, F.get(places, i + 1)))


def find_benchmark_texts(docs: DataFrame, benchmark: DataFrame, window: int = 10, near: float = 0.8) -> DataFrame:
    """Mark the words of each document that belong to a window of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns
    are ignored.  An item of fewer than ``window`` words is one window; an item without words, text or
    id is none.  The result has one row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    occurring windows), ``items`` (ids of items with such windows, as sorted strings) and ``near_items``
    (ids of items that a passage turns into when words are changed, inserted or dropped, at most
    the share 1 - ``near`` of the item's words in all; of an item of 80 words or more, one of its parts is enough).
    A null text has no words.  Repeated rows all get the same result.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), words_of("text").alias("words")).distinct()
    items = _in_parts(items.where(F.size("words") > 0)).withColumn("item", F.xxhash64("item_id", "words", "whole"))
    edits = F.when(F.col("long"), _NO_EDITS).otherwise(F.floor(F.size("words") * (1 - near) + 1e-9).cast("int"))
    items = stage(items.withColumn("edits", edits).withColumn("letters", _letters(F.col("words"), F.col("words"))), "items")
    anchors = stage(rarest_words(docs, items, window), "anchors")
    index = stage(_postings(docs).join(anchors.select("term").distinct(), "term", "left_semi"), "postings")
    start = F.col("at") - F.col("offset")
    met = index.join(anchors, "term").groupBy("row", "item").agg(
        F.collect_set(F.when(F.col("exact"), start)).alias("starts"),
        F.array_sort(F.collect_list(F.when(F.col("close"), F.struct(start.alias("start"), "at", "offset")))).alias("places"),
    )
    # An item of a few words may have one anchor only that is sure to be left.
    places = F.when(F.size("words") >= F.col("edits") + 2, _neighbours(F.col("places"), F.col("edits"))).otherwise(F.col("places"))
    met = met.join(items, "item").withColumn("places", places).where((F.size("starts") > 0) | (F.size("places") > 0))
    found = met.groupBy("row").agg(F.collect_list(F.struct("item_id", "words", "letters", "edits", "starts", "places")).alias("found"))

    def compared_with(words: Column) -> Callable[[Column], Column]:
        return lambda item: F.struct(
            item["item_id"].alias("item_id"),
            F.array_distinct(F.flatten(F.transform(item["starts"], lambda start: _covered(words, item["words"], start, window)))).alias("hit"),
            F.exists(item["places"], lambda place: _is_close(words, item, place)).alias("close"),
        )

    # A merge join at every size: its disk use follows the texts and can be foreseen from a small run.
    compared = (
        docs.join(found.hint("merge"), "row", "left")
        .select("doc_id", _once(words_of("text"), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), F.transform("found", compared_with(words)).alias("found")
        )).alias("result"))
        .select("doc_id", "result.*")
    )

    def ids(chosen: Column) -> Column:
        return F.coalesce(F.array_sort(F.array_distinct(F.transform(chosen, lambda x: x["item_id"]))), F.array().cast("array<string>"))

    hits = F.size(F.array_distinct(F.flatten(F.transform("found", lambda x: x["hit"]))))
    return compared.select(
        "doc_id",
        "n_words",
        F.when(F.col("found").isNull(), 0).otherwise(hits).cast("long").alias("n_hit"),
        ids(F.filter("found", lambda x: F.size(x["hit"]) > 0)).alias("items"),
        ids(F.filter("found", lambda x: x["close"])).alias("near_items"),
    )
