"""Token ids in flat binary files that a training job can memory-map.

One run writes three files per partition, side by side:

* ``<name>.tokens``: ids of all its documents, 16 or 32 bits each, little-endian;
* ``<name>.offsets``: 64-bit positions of each document's first id in it, and the total;
* ``<name>.ids``: the 64-bit document ids.

The partitions hold ascending ranges of document ids, or of another order.  A table of the files, written last,
gives each file's base: the number of ids in all files before it.  Only files in that table
count, so files of failed task attempts do no harm.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import subwords
from starmart.session import new_run_dir

PARTITION_CHARS = 16_000_000
_FILES = "name string, place int, documents long, tokens long, width int"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The store and path behind a folder's address, with or without ``//`` after its scheme."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _writer(folder: str, tokenizer_path: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subwords.load(tokenizer_path)
        width = 2 if max(encoder.size, end_id + 1) <= 1 << 16 else 4
        store, path = _open(folder)
        name, files, offsets, ids = uuid.uuid4().hex, None, [np.zeros(1, np.int64)], []
        total = 0
        for batch in batches:
            for part in subwords.slices(batch["text"]):
                texts = batch["text"][part.start : part.stop]
                tokens, first = subwords.encode(encoder, texts)
                if files is None:
                    files = store.open_output_stream(f"{path}/{name}.tokens")
                files.write(np.insert(tokens, first[1:], end_id).astype(f"<u{width}").tobytes())
                offsets.append(total + first[1:] + np.arange(1, len(first)))
                total = int(offsets[-1][-1])
                ids.append(batch["doc_id"][part.start : part.stop].to_numpy(zero_copy_only=False))
        if files is None:
            return
        files.close()
        ids = np.concatenate(ids)
        for suffix, values in (("offsets", np.concatenate(offsets)), ("ids", ids)):
            with store.open_output_stream(f"{path}/{name}.{suffix}") as out:
                out.write(values.astype("<i8").tobytes())
        row = {"name": [name], "place": [TaskContext.get().partitionId()], "documents": [len(ids)], "tokens": [total], "width": [width]}
        yield pa.RecordBatch.from_pydict(row, schema=pa.schema([("name", pa.string()), ("place", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32())]))

    return write


def write_tokens(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 2, folder: str | None = None, order: list[Column] | None = None) -> str:
    """Encode each text, append ``end_id``, and write the ids in ascending order of ``doc_id``, or in another ``order``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored, and rows without an
    id are left out.  A null or empty text gives the end id alone.  Rows with the same id follow
    one another.  ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR`` and
    must name a byte-level tokenizer.  Returns the folder, a new one under the session's shared
    folder unless given; its table ``files`` has one row per file, none for an empty table.
    """
    spark = docs.sparkSession
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = folder or new_run_dir(spark, "tokens")
    docs = docs.select("doc_id", "text", F.struct(*(order or ["doc_id"])).alias("place")).where("doc_id is not null")
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    written = (
        docs.repartitionByRange(1 + chars // PARTITION_CHARS, "place")
        .sortWithinPartitions("place")
        .select("doc_id", "text")
        .mapInArrow(_writer(folder, tokenizer_path, end_id), _FILES)
    )
    written.write.parquet(f"{folder}/written")
    # One row per file, so a single ordered window over them stays small.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/written").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    files.write.parquet(f"{folder}/files")
    return folder


def _reader(folder: str) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)

        def values(name: str, kind: str) -> np.ndarray:
            if isinstance(store, fs.LocalFileSystem):
                return np.memmap(f"{path}/{name}", dtype=kind, mode="r")
            with store.open_input_file(f"{path}/{name}") as data:
                return np.frombuffer(data.readall(), kind)

        for batch in batches:
            for row in batch.to_pylist():
                tokens = values(f"{row['name']}.tokens", f"<u{row['width']}")
                offsets, ids = values(f"{row['name']}.offsets", "<i8"), values(f"{row['name']}.ids", "<i8")
                step = 1_000
                for a in range(0, len(ids), step):
                    b = min(a + step, len(ids))
                    data = tokens[offsets[a] : offsets[b]].astype("<u4").tobytes()
                    borders = 4 * (offsets[a : b + 1] - offsets[a])
                    binary = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(borders.tobytes()), pa.py_buffer(data)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[a:b]), pa.array(row["base"] + offsets[a:b]), pa.array(np.diff(offsets[a : b + 1])), binary.cast(pa.binary())],
                        ["doc_id", "start", "n_tokens", "tokens"],
                    )

    return read


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in a folder of token files: its id, the number of ids before it, its number of
    ids, and the ids as little-endian unsigned 32-bit integers.  One task reads a file at a time."""
    files = spark.read.parquet(f"{folder}/files")
    count = max(1, files.count())
    return files.repartition(count, "name").mapInArrow(_reader(folder), "doc_id long, start long, n_tokens long, tokens binary")
