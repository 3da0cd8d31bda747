"""Figures of a table month by month, worked out from its load and creation times."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import ntz

RUN = "run_ts"


def _month(col: str) -> F.Column:
    return F.trunc(F.col(col).cast("date"), "month")


def monthly_checks(df: DataFrame, first: dt.datetime, last: dt.datetime, load: str = "load_dt", row_hash: str = "hash_id",
                   start: str = "effective_start_dt", end: str = "effective_end_dt") -> DataFrame:
    """What a check on the first of every month would have found, ``first`` to ``last``.

    Returns ``run_ts``, ``metric``, ``value`` and ``change`` for the rows loaded before each run: their number,
    the row hashes that several of them share and, if the table has versions, those starting at
    or after their end. Each row is counted once, in the run that first sees it, and the
    few monthly counts are then added up.
    """
    seen = F.greatest(F.add_months(_month(load), 1), F.lit(first.date())).cast("timestamp_ntz")
    rows = df.where(F.col(load) < ntz(last)).withColumn(RUN, seen)
    versioned = start in df.columns and end in df.columns
    inverted = F.count_if(F.col(start) >= F.col(end)) if versioned else F.lit(None).cast("bigint")
    counts = rows.groupBy(RUN).agg(F.count("*").alias("row_cnt"), inverted.alias("start_after_or_equals_end"))
    # A hash counts from the run that sees its second row; its list holds one entry a month at most.
    months = F.col("months")
    second = F.when(months[0]["n"] > 1, months[0][RUN]).otherwise(F.get(months, F.lit(1))[RUN])
    shared = (rows.groupBy(row_hash, RUN).agg(F.count("*").alias("n"))
              .groupBy(row_hash).agg(F.array_sort(F.collect_list(F.struct(RUN, "n"))).alias("months"))
              .select(second.alias(RUN)).where(F.col(RUN).isNotNull())
              .groupBy(RUN).agg(F.count("*").alias("n")).select(RUN, F.lit("hash_id_duplications").alias("metric"), "n"))
    metrics = ["row_cnt"] + ["start_after_or_equals_end"] * versioned
    events = reduce(DataFrame.unionByName, [
        counts.select(RUN, F.lit(m).alias("metric"), F.col(m).alias("n")) for m in metrics], shared)
    runs = df.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(first.date()), F.lit(last.date()), F.expr("interval 1 month"))).alias(RUN))
    grid = runs.select(F.col(RUN).cast("timestamp_ntz").alias(RUN), F.explode(F.array(*map(F.lit, [*metrics, "hash_id_duplications"]))).alias("metric"))
    by_run = Window.partitionBy("metric").orderBy(RUN)
    value = F.sum(F.coalesce("n", F.lit(0))).over(by_run)
    return grid.join(events, [RUN, "metric"], "left").select(RUN, "metric", value.alias("value")).withColumn(
        "change", F.col("value") - F.lag("value").over(by_run))


def arrivals_by_month(source: DataFrame, vault: DataFrame, vault_id: str, source_id: str = "id",
                      created: str = "created_at", end: str = "effective_end_dt") -> DataFrame:
    """Per month of creation: source rows, those absent from the vault and those without an open version.

    Vault rows are brought down to one per id before the join, so repeated or much-reloaded
    ids cost nothing there.
    """
    arrived = vault.where(F.col(vault_id).isNotNull()).groupBy(F.col(vault_id).alias(source_id)).agg(
        F.bool_or(F.col(end).isNull()).alias("current"))
    return source.select(source_id, _month(created).alias("created_month")).join(arrived, source_id, "left").groupBy(
        "created_month").agg(
        F.count("*").alias("source_cnt"), F.count_if(F.col("current").isNull()).alias("never_arrived_cnt"),
        F.count_if(~F.col("current")).alias("closed_cnt"))
