"""Score texts with a language model learned from the same corpus.

Two scores per text.  The base is a word model with add-one smoothing: its counts come from every
training text, through an exchange of distinct words (``exchange``).  The other comes from a causal
attention model over subword ids (``attention``), which learns from every window of every training
text.  Tasks train copies of it on the texts they read, and Spark averages the copies after each round.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import attention, exchange, subwords
from starmart.llm.words import Words, split_words
from starmart.session import new_run_dir, stage

ROUNDS = 2
WINDOWS_PER_COPY = 20_000
PART_BYTES = 4_000_000  # of text that asks for its words' counts at once
END_KEY = np.uint64(1)  # stands for the end of a text among word hashes


def _lower(texts: pa.Array) -> pa.Array:
    words = split_words(texts, lower=True)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(words.texts.astype(np.int64).tobytes()), pa.py_buffer(words.data.tobytes())])


def _encoder(tokenizer_path: str) -> Callable:
    """Adds a column with each text's ids, in lower case, and the vocabulary's size as the id of its end."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subwords.load(tokenizer_path)
        for batch in batches:
            for part in subwords.slices(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                ids, first = subwords.encode(encoder, _lower(rows["text"]))
                data = np.insert(ids, first[1:], encoder.size).astype(_id_type(encoder.size)).tobytes()
                borders = (first + np.arange(len(first))) * (len(data) // (len(ids) + len(rows)))
                column = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(borders.astype(np.int64).tobytes()), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*rows.columns, column.cast(pa.binary())], [*rows.schema.names, "ids"])

    return encode


def _id_type(size: int) -> str:
    return "<u2" if size < 1 << 16 else "<u4"


def _stored_ids(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some texts in one array, and the texts' borders in it."""
    texts = column.to_pylist()
    kind = np.dtype(_id_type(size))
    return np.frombuffer(b"".join(texts), kind), np.cumsum([0] + [len(t) // kind.itemsize for t in texts])


def _count(size: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 1, np.int64)
        for batch in batches:
            for part in subwords.slices(batch["ids"]):
                counts += np.bincount(_stored_ids(batch["ids"][part.start : part.stop], size)[0], minlength=len(counts))
        known = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(known, pa.int32()), pa.array(counts[known], pa.int64())], ["id", "count"])

    return count


def _lessons(batches: Iterator[pa.RecordBatch], size: int, classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All windows of the texts, as inputs and targets in mixed order, up to ``WINDOWS_PER_COPY`` at a time."""
    rng = np.random.default_rng(5)
    inputs, targets = np.zeros((0, attention.HISTORY + attention.BLOCK), np.uint16), np.zeros((0, attention.BLOCK), np.uint16)
    for batch in batches:
        for part in subwords.slices(batch["ids"]):
            ids, first = _stored_ids(batch["ids"][part.start : part.stop], size)
            more_inputs, more_targets, _ = attention.cut_windows(classes[ids], first)
            inputs, targets = np.concatenate([inputs, more_inputs]), np.concatenate([targets, more_targets])
            while len(inputs) >= WINDOWS_PER_COPY:
                order = rng.permutation(WINDOWS_PER_COPY)
                yield inputs[order], targets[order]
                inputs, targets = inputs[WINDOWS_PER_COPY:], targets[WINDOWS_PER_COPY:]
    if len(inputs):
        order = rng.permutation(len(inputs))
        yield inputs[order], targets[order]


def _trainer(size: int, flat: np.ndarray, vocabulary: attention.Vocabulary) -> Callable:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for inputs, targets in _lessons(batches, size, vocabulary.classes):
            better = attention.improve(flat, inputs, targets)
            yield pa.RecordBatch.from_arrays([pa.array([better.astype(np.float64).tolist()]), pa.array([len(inputs)], pa.int64())], ["weights", "windows"])

    return train


def _average(trained: DataFrame) -> DataFrame:
    """The copies' mean weight ``at`` each place; a copy counts by the windows that it learned from."""
    each = trained.select("windows", F.posexplode("weights").alias("at", "weight"))
    return each.groupBy("at").agg((F.sum(F.col("weight") * F.col("windows")) / F.sum("windows")).alias("weight"))


def learn(encoded: DataFrame, size: int) -> tuple[np.ndarray, attention.Vocabulary]:
    """Weights and vocabulary of an attention model for texts encoded as ``ids`` below ``size``."""
    encoded = encoded.select("ids")
    counts = np.zeros(size + 1, np.int64)
    for row in encoded.mapInArrow(_count(size), "id int, count long").groupBy("id").agg(F.sum("count").alias("n")).collect():  # one row per id at most
        counts[row.id] = row.n
    vocabulary = attention.Vocabulary.of(counts)
    flat = attention.start(counts, vocabulary)
    for _ in range(ROUNDS):
        trained = encoded.mapInArrow(_trainer(size, flat, vocabulary), "weights array<double>, windows long")
        for row in _average(trained).collect():
            flat[row["at"]] = row["weight"]
    return flat, vocabulary


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and each text's end, and the texts' borders among them."""
    return np.insert(words.hashes(), words.first[1:], END_KEY), words.first + np.arange(len(words.first))


def _ask_counts(buckets: int) -> Callable:
    def ask(table: pa.Table) -> pa.Table:
        keys, first = _with_ends(split_words(table["text"], lower=True))
        training = np.repeat(table["training"].to_numpy(zero_copy_only=False), np.diff(first))
        distinct, place = np.unique(keys, return_inverse=True)
        counts = np.bincount(place, training, len(distinct)).astype(np.uint32)
        return exchange.question(table["part"][0].as_py(), [(b, distinct[s].tobytes(), counts[s].tobytes()) for b, s in exchange.slices(distinct, buckets)])

    return ask


def _add_counts(asked: pa.Table) -> pa.Table:
    """Each key's count over all parts.  One reply tells the bucket's known words and tokens, too."""
    questions = asked["keys"].to_pylist()
    counts = np.frombuffer(b"".join(asked["extra"].to_pylist()), np.uint32)
    distinct, place = np.unique(np.frombuffer(b"".join(questions), np.uint64), return_inverse=True)
    totals = np.bincount(place, counts, len(distinct)).astype(np.uint64)
    cuts = np.cumsum([len(q) // 8 for q in questions])[:-1]
    replied = exchange.reply(asked, [x.tobytes() for x in np.split(totals[place], cuts)])
    sums = np.array([(totals > 0).sum(), totals.sum()], ">i8").tobytes()
    return replied.set_column(3, "extra", pa.array([sums] + [None] * (len(asked) - 1), pa.binary()))


def _attend(size: int, flat: np.ndarray, vocabulary: attention.Vocabulary) -> Callable:
    """Puts each text's log10 probability under the attention model in place of its ids."""

    def attend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = attention.unpack(flat)
        for batch in batches:
            for part in subwords.slices(batch["ids"]):
                rows = batch.slice(part.start, part.stop - part.start)
                ids, borders = _stored_ids(rows["ids"], size)
                scores = np.add.reduceat(attention.log_probabilities(weights, vocabulary, ids, borders), borders[:-1]) / np.log(10)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(scores, pa.float64())], [*rows.schema.names[:-1], "score"])

    return attend


def _score(known: int, total: int) -> Callable:
    def score(table: pa.Table, replied: pa.Table) -> pa.Table:
        replies, _ = exchange.in_order(replied)
        keys, first = _with_ends(split_words(table["text"], lower=True))
        _, place = np.unique(keys, return_inverse=True)
        counts = np.frombuffer(b"".join(replies), np.uint64)[place]
        logs = np.log10((counts + 1.0) / (total + known + 1))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": pc.invert(table["training"]),
                "n_tokens": np.diff(first),
                "n_known": np.add.reduceat((counts > 0).astype(np.int64), first[:-1]),
                "train_tokens": np.full(len(table), total, np.int64),
                "base_score": np.add.reduceat(logs, first[:-1]),
                "score": table["score"],
            }
        )

    return score


def score_texts(docs: DataFrame, training: Column, tokenizer_path: str | None = None) -> DataFrame:
    """Score every text by models learned from the rows for which ``training`` is true.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns serve ``training`` only.  A to Z count as
    lower case; tokens are runs of characters other than ASCII white space, and one end per text.  A null
    text is an empty one, which has its end as its only token.

    The result has one row per input row: ``doc_id``, ``held_out`` (not in training), ``n_tokens``,
    ``n_known`` (tokens that training texts have), ``train_tokens`` (tokens of all training texts), and
    ``base_score`` and ``score``, the text's log10 probability under the word and the attention model.
    Without training texts, both models are uniform or nearly so.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = subwords.load(tokenizer_path).size
    parts, buckets = exchange.in_parts(docs, part_bytes=PART_BYTES)
    columns, folder = "doc_id long, text string, training boolean, part long", new_run_dir(docs.sparkSession, "encoded")
    parts.mapInArrow(_encoder(tokenizer_path), f"{columns}, ids binary").write.option("compression", "zstd").parquet(folder)
    parts = docs.sparkSession.read.parquet(folder)
    flat, vocabulary = learn(parts.where("training"), size)
    asked = parts.drop("ids", "doc_id").groupBy("part").applyInArrow(_ask_counts(buckets), exchange.ASKED)
    counts = stage(asked.groupBy("bucket").applyInArrow(_add_counts, exchange.REPLIED), "counts")
    number = lambda a: F.conv(F.hex(F.substring("extra", a, 8)), 16, 10).cast("long")
    known, total = counts.where("extra is not null").agg(F.sum(number(1)), F.sum(number(9))).first()
    scored = parts.mapInArrow(_attend(size, flat, vocabulary), f"{columns}, score double")
    return scored.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(
        _score(known or 0, total or 0),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
