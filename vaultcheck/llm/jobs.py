"""The operators of this package applied to a folder with one Parquet table per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from .bpe import encode_texts
from .decontamination import benchmark_hits
from .html_text import extract_text
from .inner_product_search import top_products
from .language_model import score_texts
from .near_dedup import near_duplicates
from .sharding import assign_shards
from .toxicity import is_held_out, score_toxicity
from .vector_dedup import near_vectors
from .warc import archive_records, read_archives, write_archives

SHARDS = [f"shard-{n:03d}" for n in range(64)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    path = write_archives(archive_records(table(spark, folder, "pages")), work_path(spark, "archives", fresh=True))
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri", "intact")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, as learned from the labelled ones."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; return token counts and digests."""
    return encode_texts(table(spark, folder, "documents").select("doc_id", "text"), default_tokenizer(), ids=None).drop("text")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents under a language model learned from six sevenths of them."""
    return score_texts(table(spark, folder, "documents"), is_held_out("doc_id", 7, 2))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.95."""
    return near_vectors(table(spark, folder, "embeddings"))


def nearest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, the ten with the largest inner product."""
    vectors = table(spark, folder, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link all documents whose shingles are 85 % the same."""
    return near_duplicates(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents on 64 shards by their ids."""
    return assign_shards(table(spark, folder, "documents").select("doc_id"), ["doc_id"], SHARDS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_text(table(spark, folder, "pages"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark passages in all documents."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
