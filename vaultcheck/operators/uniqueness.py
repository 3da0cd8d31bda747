"""Uniqueness audits: duplicated row hashes and keys, repeated open versions, hub-key mapping.

Every count groups by the audited columns, so NULLs form one group and partial
aggregation collapses a hot value on each executor before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col_list, comparable
from .vault import END, OWNER


def duplicate_groups(df: DataFrame, keys: str | Iterable[str], distinct_rows: bool = True,
                     count_col: str = "row_cnt") -> DataFrame:
    """Key values occurring in more than one row, with their row count.

    With ``distinct_rows`` it also gives ``distinct_row_cnt``, the number of
    distinct whole rows (NULL equal to NULL) among them: 1 means reloaded copies,
    more means different rows share the key. Duplicated keys are found first from
    the key columns alone and select their rows, so only those rows are grouped whole.
    """
    keys = col_list(keys)
    per_key = (df.groupBy(*keys).agg(F.count("*").alias(count_col))
                 .filter(F.col(count_col) > 1))
    if not distinct_rows:
        return per_key
    rows = comparable(df)
    dup = per_key.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = [rows[k].eqNullSafe(dup[f"_k_{k}"]) for k in keys]
    rows = rows.join(dup, reduce(lambda a, b: a & b, cond), "left_semi")
    per_row = rows.groupBy(*rows.columns).agg(F.count("*").alias("_n"))
    return (per_row.groupBy(*keys)
                   .agg(F.sum("_n").cast("bigint").alias(count_col),
                        F.count("*").alias("distinct_row_cnt"))
                   .filter(F.col(count_col) > 1))


def duplicate_count(df: DataFrame, keys: str | Iterable[str], name: str) -> DataFrame:
    """One row: how many key values occur in more than one row (values, not surplus rows)."""
    keys = col_list(keys)
    per_key = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).alias(name))


def hash_duplicates(df: DataFrame, col: str = "hash_id") -> DataFrame:
    return duplicate_count(df, [col], "hash_id_duplications")


def key_duplicates(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    return duplicate_count(df, list(keys), "pk_duplicates")


def multiple_current_versions(df: DataFrame, entity: Iterable[str] = ("h_person_sid", OWNER),
                              end: str = END) -> DataFrame:
    """Entities with more than one open version, which makes current-row joins multiply."""
    open_rows = df.filter(F.col(end).isNull())
    out = duplicate_groups(open_rows, list(entity), count_col="open_cnt")
    return out.withColumnRenamed("distinct_row_cnt", "distinct_open_cnt")


def hub_key_consistency(df: DataFrame, natural_id: str = "record_source_person_id",
                        hub_key: str = "h_person_sid", source: str = "record_source") -> DataFrame:
    """Natural ids mapped to several hub keys, and hub keys carrying several natural ids.

    Both directions are read from the distinct (source, id, key) triples, computed
    once; each direction is then a grouped count over those triples.
    """
    id_type, key_type = df.schema[natural_id].dataType, df.schema[hub_key].dataType
    triples = (df.filter(F.col(natural_id).isNotNull())
                 .select(source, natural_id, hub_key).distinct())
    id_to_keys = (triples.groupBy(source, natural_id).agg(F.count(hub_key).alias("value_cnt"))
                         .filter(F.col("value_cnt") > 1)
                         .select(F.lit("id_to_many_keys").alias("kind"), source, natural_id,
                                 F.lit(None).cast(key_type).alias(hub_key), "value_cnt"))
    key_to_ids = (triples.groupBy(source, hub_key).agg(F.count(natural_id).alias("value_cnt"))
                         .filter(F.col("value_cnt") > 1)
                         .select(F.lit("key_to_many_ids").alias("kind"), source,
                                 F.lit(None).cast(id_type).alias(natural_id), hub_key,
                                 "value_cnt"))
    return id_to_keys.unionByName(key_to_ids)
