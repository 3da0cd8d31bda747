"""Checks chosen by the columns that a table has, for databases without a catalog of their own."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import ntz
from ..operators.vault import END, START

HASH = "hash_id"


def can_be_audited(columns: list[str]) -> bool:
    """Whether a table has a row hash or a version's start and end, by exact column names."""
    return HASH in columns or {START, END} <= set(columns)


def audit_by_columns(tables: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """One row per table: columns, rows, repeated row hashes, and versions that end too early or too late.

    A table is read once. Rows are grouped by hash, where there is one, and the version tests are
    summed up within the groups, so copies collapse before the shuffle. Tests whose columns a table
    lacks are NULL.
    """
    parts = []
    for name, table in sorted(tables.items()):
        columns = table.columns
        rows = table.toDF(*[f"c{i}" for i in range(len(columns))])
        at = lambda c: F.col(f"c{columns.index(c)}")
        has_hash, has_versions = HASH in columns, {START, END} <= set(columns)
        early = F.count_if(at(START) >= at(END)) if has_versions else F.lit(None).cast("bigint")
        late = F.count_if(at(END) > ntz(as_of)) if has_versions else F.lit(None).cast("bigint")
        groups = rows.groupBy(*([at(HASH)] if has_hash else [])).agg(F.count("*").alias("n"), early.alias("early"), late.alias("late"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint") if has_versions else F.lit(None).cast("bigint")
        parts.append(groups.agg(
            F.lit(name).alias("table_name"), F.lit(len(columns)).cast("bigint").alias("column_cnt"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_cnt"),
            (F.count_if(F.col("n") > 1) if has_hash else F.lit(None).cast("bigint")).alias("hash_id_duplications"),
            total("early").alias("start_after_or_equals_end"), total("late").alias("end_in_future")))
    return reduce(DataFrame.unionByName, parts)
