"""Cheap profiles of vault tables: approximate distinct keys and load-latency quantiles.

Both use mergeable sketches (a DataSketches HyperLogLog and a Greenwald-Khanna
summary), so every executor summarises its own rows and only the sketches are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import in_window
from .vault import LOAD, START

# Log2 of the distinct-count sketch's buckets: relative standard error about
# 1.04 / sqrt(2**14) = 0.8%, so a 5% tolerance is some six standard errors.
DISTINCT_LG_K = 14
# Rank accuracy of the quantile summary: rank error of about 1/ACCURACY.
QUANTILE_ACCURACY = 100_000


def approx_distinct_keys(df: DataFrame, table_name: str, hub_key: str,
                         lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Exact row count and an estimate of distinct non-NULL hub keys, in one scan."""
    return df.agg(F.lit(table_name).alias("table_name"),
                  F.count("*").alias("row_cnt"),
                  F.hll_sketch_estimate(F.hll_sketch_agg(hub_key, lg_k)).cast("double")
                   .alias("approx_distinct_keys"))


def delay_hours(start: str = START, load: str = LOAD):
    """Hours from a version becoming effective to its load, as a real number."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(load)) / F.lit(3_600_000_000.0)


def load_latency_quantiles(df: DataFrame, table_name: str, quantiles=(0.5, 0.9),
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the load delay; rows lacking either time are ignored."""
    timed = df.filter(F.col(START).isNotNull() & F.col(LOAD).isNotNull())
    delays = timed.select(delay_hours().alias("_d"))
    q = delays.agg(F.percentile_approx("_d", list(quantiles), accuracy).alias("_q"))
    names = [f"p{int(round(x * 100))}_hours" for x in quantiles]
    return q.select(F.lit(table_name).alias("table_name"),
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def column_null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs and the NULL share in percent, from one scan of the table."""
    cols = df.columns
    # count(c) skips NULLs and needs no predicate per row: NULLs = rows - count(c)
    counted = df.agg(F.count("*").alias("_rows"),
                     *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    per_col = counted.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias("ordinal_position"),
                 F.lit(c).alias("column_name"),
                 (F.col("_rows") - F.col(f"_n{i}")).alias("null_cnt"))
        for i, c in enumerate(cols)])))
    return per_col.select(
        F.lit(table_name).alias("table_name"), "column_name",
        (F.col("ordinal_position") + 1).cast("bigint").alias("ordinal_position"),
        F.col("_rows").alias("row_cnt"), "null_cnt",
        F.when(F.col("_rows") > 0, F.lit(100.0) * F.col("null_cnt") / F.col("_rows"))
         .alias("null_pct"))


def version_count_profile(df: DataFrame, table_name: str, entity: list[str],
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Versions per entity: entities, rows, the largest count and its median and 99th percentile.

    One grouped count per entity (partially aggregated, so a hot entity costs one row
    per task), then one sketch over the counts.
    """
    per_entity = df.groupBy(*entity).agg(F.count("*").alias("_v"))
    return per_entity.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("entity_cnt"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("row_cnt"),
        F.max("_v").alias("max_versions"),
        F.percentile_approx("_v", 0.5, accuracy).alias("p50_versions"),
        F.percentile_approx("_v", 0.99, accuracy).alias("p99_versions"))


def load_freshness(df: DataFrame, table_name: str, as_of, bounds,
                   owner: str = "record_owner", load: str = LOAD) -> DataFrame:
    """Per owner: rows, the last load time, whole days from it to ``as_of``, and the rows
    loaded within the inclusive date ``bounds``. One aggregate over the table."""
    return df.groupBy(owner).agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_cnt"),
        F.max(load).alias("last_load_dt"),
        F.count_if(in_window(load, bounds)).alias("rows_in_window"),
    ).select("table_name", owner, "row_cnt", "last_load_dt",
             F.date_diff(F.lit(as_of), F.to_date("last_load_dt")).cast("bigint")
              .alias("days_since_last_load"),
             "rows_in_window")
