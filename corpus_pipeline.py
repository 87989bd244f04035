"""From raw documents to token files for training, stage by stage.

Each stage takes the documents that the one before it kept, and its result is stored before the next
one reads it, so a lost executor repeats work of one stage at most.  All stages but the last return
the columns of the documents they were given.

    spark-submit corpus_pipeline.py FOLDER

runs them on ``FOLDER/documents.parquet``, with the labels and the benchmark beside it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import contamination, mixing, near_copies, quality, token_files
from starmart.session import build_session, new_run_dir

LEAST_QUALITY = 0.3
BENCHMARK_WORDS = 10


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network, trained on the labelled ones, gives less than 0.3.

    Without labelled texts of both kinds there is nothing to judge by, and all documents stay.
    """
    net = quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_of(net) >= LEAST_QUALITY) if net.learned else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles.

    Documents without an id cannot be told apart later on and stay.
    """
    copies = near_copies.near_copies(docs, shingle=5, percent=80).where(~F.col("kept"))
    return docs.join(copies.select("doc_id").hint("merge"), "doc_id", "left_anti")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.

    Shorter items are left out: their few words also stand in clean documents.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    long_enough = benchmark.where(F.size(contamination.words_of("text")) >= BENCHMARK_WORDS)
    found = contamination.find_benchmark_texts(docs, long_enough, window=BENCHMARK_WORDS)
    return docs.join(found.where("n_hit > 0").select("doc_id").hint("merge"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, to bring the sources' weights closer together.

    The rows are sorted into the mixture's order: pass by pass, and the blocks of all sources shuffled within each.
    """
    mixed = mixing.mix_sources(docs, max_repeats=2.0)
    return mixed.orderBy("mix_pass", "mix_block", F.xxhash64("doc_id")).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the texts as token files, in the order in which their rows are stored; returns each document's place.

    Rows that are not read straight from files have no such order and are written by their ids.
    """
    stored = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    try:
        docs.select(*stored)
    except AnalysisException:
        stored = None
    folder = token_files.write_tokens(docs, order=stored)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.lit(folder).alias("folder"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_texts),
    ("near copies", drop_near_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("mixture", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).show()
