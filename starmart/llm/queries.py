"""The training-data jobs over one folder of Parquet tables.

Each function takes a session and the folder, applies an operator of this package to
its whole table and returns one row per input row or record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import contamination, language_model, mixing, near_copies, packing, quality, repeats, token_files, url_rules, vector_search, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 13 words that an earlier document has, as counts and a digest."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "repeats")


def run_write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read each one's place and checksum back from them."""
    written = token_files.write_tokens(_table(spark, folder, "documents"), end_id=2)
    return token_files.read_tokens(spark, written).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_copies.near_copies(_table(spark, folder, "documents"), shingle=2, percent=80)


def run_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most similar vectors for every vector whose id is divisible by 20."""
    vectors = vector_search.whole_numbers(_table(spark, folder, "embeddings"), scale=64)
    return vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def run_judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by a short list of allowed and blocked sites and sections."""
    return url_rules.judge_urls(
        _table(spark, folder, "pages"), allow=["org/", "com/fr/"], block=["example.org/es/", "example.org/en/1", "com/de/"]
    )


def run_warc_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain-text records of all pages, derived from their response records."""
    return warc.derivatives(warc.response_records(_table(spark, folder, "pages")))


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all documents in which no source repeats more than twice: which ones, how often and where."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), max_repeats=2.0)
    return mixed.select("doc_id", "source", "mix_pass", "mix_block", "mix_weight")


def run_find_benchmark_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of ten or more words from benchmark items."""
    found = contamination.find_benchmark_texts(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "near_items",
    )


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    net = quality.learn(docs.where(~held_out), _table(spark, folder, "labels"))
    scores = docs.select("doc_id", held_out.alias("held_out"), quality.quality_of(net).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def run_score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under models that learn from six sevenths of the documents."""
    training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return language_model.score_texts(_table(spark, folder, "documents"), training)


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: each piece's place and a checksum of its ids."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), longest=2048, end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
