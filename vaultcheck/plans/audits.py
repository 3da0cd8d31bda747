"""Audit runs: discover tables from a catalog snapshot, check each, stamp and keep the results.

Discovery collects catalog metadata only (table names and key columns, a few
rows per table); each table's check is one aggregate over its own scan, and the
per-table results are stacked with ``unionByName`` into one small frame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from ..functions.columns import literal_frame
from ..operators import reconcile as R
from ..operators import temporal as T
from ..operators import uniqueness as U
from ..operators.vault import END, LOAD, START
from ..sources.catalog import CatalogSnapshot
from ..sources.warehouse import Warehouse
from .cases import CASES, ReconCase


def _union(parts: list[DataFrame], schema: StructType, spark) -> DataFrame:
    if not parts:
        return literal_frame(spark, [], schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


def catalog_layout(catalog: CatalogSnapshot, only: Iterable[str] | None = None
                   ) -> dict[str, tuple[list[str], list[str]]]:
    """Per catalogued table: its columns in column order and its primary key in key order.

    One small job over catalog metadata, restricted to the tables in ``only`` when
    given; the result has a few names per table.
    """
    if only is not None:
        names = sorted(set(only))
        catalog = CatalogSnapshot(catalog.columns.filter(F.col("table_name").isin(names)),
                                  catalog.key_usage.filter(F.col("table_name").isin(names)),
                                  catalog.views)
    cols = catalog.columns.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct("ordinal_position", "column_name"))).alias("cols"))
    keys = catalog.primary_key_usage().groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct("ordinal_position", "column_name"))).alias("keys"))
    rows = cols.join(keys, "table_name", "left").collect()
    return {r.table_name: ([c.column_name for c in r.cols],
                           [k.column_name for k in (r["keys"] or [])]) for r in rows}


def catalog_tables(catalog: CatalogSnapshot, only: Iterable[str] | None = None
                   ) -> dict[str, list[str]]:
    """Columns of each catalogued table, in column order (metadata only)."""
    return {t: cols for t, (cols, _) in catalog_layout(catalog, only).items()}


# ------------------------------------------------------------------ hash ids

HASH_AUDIT_SCHEMA = StructType([StructField("table_name", StringType()),
                                StructField("hash_id_duplications", LongType())])


Layout = dict[str, tuple[list[str], list[str]]]


def hash_id_audit(tables: dict[str, DataFrame], catalog: CatalogSnapshot,
                  hash_col: str = "hash_id", layout: Layout | None = None) -> DataFrame:
    """Duplicated row-hash values of every supplied table the catalog lists with ``hash_col``."""
    layout = layout if layout is not None else catalog_layout(catalog, only=tables)
    listed = {t: cols for t, (cols, _) in layout.items()}
    eligible = sorted(t for t, cols in listed.items() if hash_col in cols and t in tables)
    parts = [U.hash_duplicates(tables[t], hash_col).select(F.lit(t).alias("table_name"), "*")
             for t in eligible]
    return _union(parts, HASH_AUDIT_SCHEMA, catalog.columns.sparkSession)


# ------------------------------------------------------------------ primary keys

KEY_AUDIT_SCHEMA = StructType([StructField("table_name", StringType()),
                               StructField("has_pks", BooleanType()),
                               StructField("pk_duplicates", LongType())])


def primary_key_audit(tables: dict[str, DataFrame], catalog: CatalogSnapshot,
                      min_key_columns: int = 1, layout: Layout | None = None) -> DataFrame:
    """Per supplied catalogued table: whether it has a key, and its duplicated key values.

    A table whose key has fewer than ``min_key_columns`` columns counts as keyless
    and gets a NULL count; keyless tables are reported, not skipped.
    """
    layout = layout if layout is not None else catalog_layout(catalog, only=tables)
    spark = catalog.columns.sparkSession
    parts = []
    for t in sorted(x for x in layout if x in tables):
        key = layout[t][1]
        if len(key) >= min_key_columns and key:
            parts.append(U.key_duplicates(tables[t], key).select(
                F.lit(t).alias("table_name"), F.lit(True).alias("has_pks"), "pk_duplicates"))
        else:
            parts.append(literal_frame(spark, [(t, False, None)], KEY_AUDIT_SCHEMA))
    return _union(parts, KEY_AUDIT_SCHEMA, spark)


# ------------------------------------------------------------------ version histories

TEMPORAL_AUDIT_SCHEMA = StructType([StructField("table_name", StringType())] + [
    StructField(n, LongType()) for n in ("start_after_or_equals_end", "start_after_end_plus_1h",
                                         "start_before_end_plus_1h", "end_in_future",
                                         "gap_btw_start_and_prevend")])


def temporal_audit(tables: dict[str, DataFrame], catalog: CatalogSnapshot, as_of: dt.datetime,
                   min_key_columns: int = 2, layout: Layout | None = None) -> DataFrame:
    """History audits of every supplied table with a start column and a composite key.

    The entity is the key without the start, end and load columns. All eligible
    tables go through one version sequence: each row is projected to its table
    name, its entity values as a list of strings (casts are one-to-one per column,
    and list comparison treats NULLs as equal), and its start, load and end. One
    range partitioning and one checkpoint then serve every table.
    """
    layout = layout if layout is not None else catalog_layout(catalog, only=tables)
    spark = catalog.columns.sparkSession
    parts = []
    eligible = [t for t, (cols, key) in sorted(layout.items())
                if t in tables and START in cols and len(key) >= min_key_columns]
    for t in eligible:
        key = layout[t][1]
        df = tables[t]
        entity = [k for k in key if k not in (START, END, LOAD)]
        load = F.col(LOAD) if LOAD in df.columns else F.lit(None).cast("timestamp_ntz")
        parts.append(df.select(F.lit(t).alias("table_name"),
                               F.array(*[F.col(c).cast("string") for c in entity]).alias("_entity"),
                               F.col(START).alias(START), load.alias(LOAD), F.col(END).alias(END)))
    if not parts:
        return literal_frame(spark, [], TEMPORAL_AUDIT_SCHEMA)
    stacked = reduce(DataFrame.unionByName, parts)
    found = T.temporal_summary(stacked, ["table_name", "_entity"], as_of, by=["table_name"])
    # A table without rows has no faults, and still its row.
    return literal_frame(spark, [(t,) for t in eligible], "table_name string").join(
        found, "table_name", "left").fillna(0).select(*TEMPORAL_AUDIT_SCHEMA.names)


# ------------------------------------------------------------------ reconciliation

RECON_METRICS = ("source_cnt", "target_cnt", "diff_cnt", "completion_pct", "source_col_cnt",
                 "mismatched_col_cnt", "rows_diff_values_cnt", "target_only_cnt")


def _labels(case: ReconCase) -> list:
    return [F.lit(case.source).alias("source"), F.lit(case.name).alias("test_name")]


def reconcile_case(case: ReconCase, wh: Warehouse) -> DataFrame:
    """One case's summary row, labelled with its source, name and notes."""
    s, t = case.build(wh)
    summary = R.recon_summary(s, t, case.source_weight, case.target_weight)
    return summary.select(*_labels(case), *RECON_METRICS, "mismatched_cols",
                          F.lit(case.notes).alias("notes"))


def case_differences(case: ReconCase, wh: Warehouse) -> DataFrame:
    """The rows behind a case's summary: keys by status when the case has a natural
    key, otherwise the row values whose occurrence counts differ."""
    s, t = case.build(wh)
    if case.keys:
        return R.recon_rows_keyed(s, t, list(case.keys))
    return R.recon_rows_multiset(s, t, None, case.source_weight, case.target_weight)


def _reconcile_shared(cases: list[ReconCase], wh: Warehouse) -> DataFrame:
    """Cases that share a tagged builder: both sides built and compared once, split by tag."""
    first = cases[0]
    s, t = first.shared(wh)
    by_tag = {c.tag_value: c for c in cases}
    summary = R.recon_summary_by(s, t, first.tag, list(by_tag), first.source_weight,
                                 first.target_weight)
    source = F.col(first.tag)
    name = notes = None
    for value, case in by_tag.items():
        name = (F.when(source == value, case.name) if name is None
                else name.when(source == value, case.name))
        notes = (F.when(source == value, case.notes) if notes is None
                 else notes.when(source == value, case.notes))
    return (summary.select(F.lit(first.source).alias("source"), name.alias("test_name"),
                           *RECON_METRICS, "mismatched_cols", notes.alias("notes")))


def split_by_tables(wh: Warehouse, cases: Iterable[ReconCase] = CASES) -> tuple[list[ReconCase], dict[str, str]]:
    """The cases whose tables the warehouse holds, and what the others miss, by case name."""
    found, absent = [], {}
    for case in cases:
        try:
            case.build(wh)
            found.append(case)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "TABLE_OR_VIEW_NOT_FOUND" not in str(err):
                raise
            absent[case.name] = str(err).splitlines()[0]
    return found, absent


def reconciliation(wh: Warehouse, cases: Iterable[ReconCase] = CASES) -> DataFrame:
    """Every case's metrics, one row per case.

    Cases with a shared builder are reconciled in one pass per builder.
    """
    cases = list(cases)
    parts, shared = [], {}
    for case in cases:
        if case.shared is None:
            parts.append(reconcile_case(case, wh))
        else:
            shared.setdefault(case.shared, []).append(case)
    parts += [_reconcile_shared(group, wh) for group in shared.values()]
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class Family:
    """A check family of the combined audit: how to run it and how to read its rows."""

    name: str
    subject: str                 # column naming what was checked
    faults: tuple[str, ...]      # metrics that must be zero to pass
    info: tuple[str, ...] = ()   # descriptive metrics


AUDIT_REPORT_SCHEMA = StructType([
    StructField("env", StringType()), StructField("run_ts", TimestampNTZType()),
    StructField("check", StringType()), StructField("subject", StringType()),
    StructField("metric", StringType()), StructField("value", DoubleType()),
    StructField("status", StringType()), StructField("detail", StringType())])


def to_status_rows(df: DataFrame, family: Family) -> DataFrame:
    """A family's wide result as (check, subject, metric, value, status, detail) rows."""
    metrics = [m for m in family.faults + family.info if m in df.columns]
    typed = df.select(F.col(family.subject).cast("string").alias("subject"),
                      *[F.col(m).cast("double").alias(m) for m in metrics])
    long = typed.unpivot(["subject"], metrics, "metric", "value")
    status = (F.when(F.col("metric").isin(*family.info), F.lit("info"))
               .when(F.col("value").isNull(), F.lit("info"))
               .when(F.col("value") == 0, F.lit("pass")).otherwise(F.lit("fail")))
    return long.select(F.lit(family.name).alias("check"), "subject", "metric", "value",
                       status.alias("status"), F.lit(None).cast("string").alias("detail"))
