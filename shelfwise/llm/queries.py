"""The operators over the tables of a data folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, mixing, personal_data, quality, secrets, sharding, token_counts, toxicity, vector_codes
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.top_k import top_k


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 rows of ``embeddings`` with the largest integer inner product, for every 50th id."""
    vectors = table(spark, folder, "embeddings")
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5, scale=256)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizer`` defaults to byte_bpe_50k.json in ``TOKENIZER_DIR``."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return token_counts.count_tokens(table(spark, folder, "documents"), f.read(), limit=512)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold an item of ``benchmark``, with the item and its place."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, over two-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), words=2, percent=80)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned from ``labels.toxic``."""
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, table(spark, folder, "labels")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from ``labels.quality``."""
    docs = table(spark, folder, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, table(spark, folder, "labels")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    rows = sharding.assign_shards(table(spark, folder, "documents"), shards=24)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, as counts and digests of their places."""
    return secrets.secret_digests(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources at one and a half times their size."""
    mix = mixing.mix(table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All ``embeddings`` as codes of eight parts, with codebooks of 16 entries learned from them."""
    return vector_codes.compress(table(spark, folder, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents, as counts and digests of their places."""
    return personal_data.personal_data_digests(table(spark, folder, "documents"))
