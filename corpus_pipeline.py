"""Documents to training tokens: drop toxic texts, near-duplicates and benchmark passages, then encode.

Each stage's result is written as Parquet and read again as the next one's input, so a job that
loses executors repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultcheck.llm.bpe import encode_texts
from vaultcheck.llm.decontamination import benchmark_hits
from vaultcheck.llm.jobs import default_tokenizer, table
from vaultcheck.llm.near_dedup import near_duplicates
from vaultcheck.llm.toxicity import score_toxicity
from vaultcheck.session import work_path


def _with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a key of their id and text, as ids may be missing or stand for several texts.

    The key's column is returned too; it has a name that the documents lack.
    """
    key = "row_key"
    while key in (column.lower() for column in docs.columns):
        key += "_"
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    scored = score_toxicity(docs, table(spark, sf_dir, "labels"), with_rows=True)
    return scored.where("predicted = 0").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id. Repeated rows count once.

    Texts that share four fifths of their word shingles are near-duplicates.
    """
    rows, key = _with_keys(docs)
    groups = near_duplicates(rows, percent=80, band=4, doc_id=key).select(F.col("doc_id").alias(key), "component_id").distinct()
    first = groups.join(rows.select(key, "doc_id").distinct(), key).groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key)).alias("first")).select(f"first.{key}")
    return rows.dropDuplicates([key]).join(first, key, "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    rows, key = _with_keys(docs)
    hits = benchmark_hits(rows, table(spark, sf_dir, "benchmark"), doc_id=key).where("contaminated")
    return rows.join(hits.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, as little-endian 32-bit integers, with their count and digests."""
    return encode_texts(docs, default_tokenizer()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus", fresh=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
