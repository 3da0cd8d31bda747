"""Reconciliation cases that a user writes as two SQL texts.

The texts name warehouse tables as they are called in every environment, and may hold the
placeholders ``{start_time}`` and ``{end_time}`` for the look-back window's first and last date.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import literal_frame
from ..functions.time import window_bounds
from ..operators.reconcile import completion_pct, multiset_totals, occurrence_counts
from ..sources.warehouse import Warehouse

# Session settings that change what a text means or how it runs.
CARRIED_CONF = ("spark.sql.session.timeZone", "spark.sql.ansi.enabled", "spark.sql.caseSensitive",
                "spark.sql.shuffle.partitions")


@dataclasses.dataclass(frozen=True)
class SqlCase:
    """``source`` is the system the rows come from; ``notes`` are kept with the results."""

    source: str
    test_name: str
    source_sql: str
    target_sql: str
    notes: str = ""


def isolated(wh: Warehouse) -> Warehouse:
    """The warehouse in a session of its own, so that environments' equal table names can't clash."""
    session = wh.spark.newSession()
    for key in CARRIED_CONF:
        session.conf.set(key, wh.spark.conf.get(key))
    return dataclasses.replace(wh, spark=session)


def run_sql_case(wh: Warehouse, case: SqlCase, as_of: dt.date, use_time_interval: bool) -> DataFrame:
    """One row: status ``ok``, both row counts, their difference, the completion and unpaired rows of each side."""
    start, end = window_bounds(as_of, enabled=use_time_interval)
    fill = lambda text: text.replace("{start_time}", start.isoformat()).replace("{end_time}", end.isoformat())
    words = set(re.findall(r"\w+", f"{case.source_sql} {case.target_sql}"))
    tables = tuple(name for name in wh.names() if name in words)
    source, target = wh.sql(fill(case.source_sql), tables=tables), wh.sql(fill(case.target_sql), tables=tables)
    s, t = F.col("source_cnt"), F.col("target_cnt")
    return multiset_totals(occurrence_counts(source, target)).select(
        F.lit(case.source).alias("source"), F.lit(case.test_name).alias("test_name"), F.lit(case.notes).alias("notes"),
        F.lit(use_time_interval).alias("use_time_interval"), F.lit("ok").alias("status"), F.lit(None).cast("string").alias("detail"), s, t, (s - t).alias("diff_cnt"),
        completion_pct(s, t).alias("completion_pct"), F.col("source_only_cnt").alias("rows_diff_values_cnt"),
        "target_only_cnt")


def failed_sql_case(spark: SparkSession, case: SqlCase, use_time_interval: bool, message: str) -> DataFrame:
    """The row of a case that could not run: status ``error``, the message and no counts."""
    return literal_frame(spark, [(case.source, case.test_name, case.notes, use_time_interval, "error", message, *[None] * 6)],
                         "source string, test_name string, notes string, use_time_interval boolean, status string, detail string, "
                         "source_cnt bigint, target_cnt bigint, diff_cnt bigint, completion_pct double, rows_diff_values_cnt bigint, "
                         "target_only_cnt bigint")
