"""Catalog reports: table details, key lists and drift between the uat and prod environments."""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import declared as S
from ..operators import drift as D
from ..operators import views as V
from ..session import warehouse_path
from ..sources.catalog import CatalogSnapshot
from ..sources.history import report_export, report_read
from ..sources.warehouse import Warehouse

LEFT, RIGHT = "uat", "prod"


def _snapshot(spark: SparkSession, warehouse_dir: str) -> CatalogSnapshot:
    return CatalogSnapshot.read(Warehouse.open(spark, warehouse_dir))


def table_details(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each catalogued table of each environment: columns in order and its key columns."""
    return D.table_details(_snapshot(spark, warehouse_dir))


def primary_keys(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each catalogued table's primary-key columns in key order; empty when keyless."""
    return D.primary_keys(_snapshot(spark, warehouse_dir))


def table_drift(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Tables present in only one of the two environments."""
    return D.table_drift(_snapshot(spark, warehouse_dir), LEFT, RIGHT)


def column_drift(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Shared tables whose column names differ, with the names on each side only."""
    return D.column_drift(_snapshot(spark, warehouse_dir), LEFT, RIGHT)


def key_drift(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Shared tables whose primary-key column sets differ."""
    return D.key_drift(_snapshot(spark, warehouse_dir), LEFT, RIGHT)


def column_type_drift(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Shared columns whose declared types differ."""
    return D.column_type_drift(_snapshot(spark, warehouse_dir), LEFT, RIGHT)


def schema_drift_report(spark: SparkSession, snapshot: CatalogSnapshot, report_dir: str,
                        left: str = LEFT, right: str = RIGHT) -> DataFrame:
    """Write the three schema reports and return the column and key differences.

    Reports: ``table_details`` of the right-hand (production) environment,
    ``table_differences`` (tables on one side only) and ``column_differences``.
    The differences are returned as read back from their report, lists restored
    from their JSON text, so the caller sees exactly what was written.
    """
    details = D.table_details(snapshot).filter(F.col("env") == right).drop("env")
    report_export(details, f"{report_dir}/table_details")
    report_export(D.table_drift(snapshot, left, right), f"{report_dir}/table_differences")
    differences = D.schema_drift(snapshot, left, right)
    report_export(differences, f"{report_dir}/column_differences")
    return report_read(spark, f"{report_dir}/column_differences", differences.schema)


def schema_drift_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compare the two catalogs, write the reports, return tables whose columns or keys differ."""
    report_dir = warehouse_path(spark, warehouse_dir, "reports", "schema_drift")
    return schema_drift_report(spark, _snapshot(spark, warehouse_dir), report_dir)


def view_presence_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Business views present in only one environment, also written as a report."""
    out = D.view_presence(_snapshot(spark, warehouse_dir), LEFT, RIGHT)
    path = warehouse_path(spark, warehouse_dir, "reports", "view_presence")
    report_export(out, path)
    return out


def view_definition_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Business views missing on one side or whose stripped texts differ, also written as a report."""
    out = D.view_definition_drift(_snapshot(spark, warehouse_dir), LEFT, RIGHT)
    path = warehouse_path(spark, warehouse_dir, "reports", "view_definitions")
    report_export(out, path)
    return out


def view_change_kinds(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Business views that differ between uat and prod: in content, or in their layout only."""
    return V.view_change_kinds(_snapshot(spark, warehouse_dir).views, LEFT, RIGHT)


def broken_views(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Business views that name vault tables or columns their own environment lacks."""
    catalog = _snapshot(spark, warehouse_dir)
    return S.broken_references(catalog.views, catalog.columns)


def declared_schema_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Stored vault tables of both environments that depart from their catalogs.

    Tables are read with the types they are stored in; those of uat have ``uat_`` before their names.
    """
    catalog = _snapshot(spark, warehouse_dir)
    prod = dataclasses.replace(Warehouse.open(spark, warehouse_dir), schemas={})
    parts = []
    for env, wh in {LEFT: dataclasses.replace(prod, env=LEFT, layout="uat_{name}.parquet"), RIGHT: prod}.items():
        columns = catalog.env(env).columns
        listed = {r[0] for r in columns.where(F.col("table_name").isin(wh.names())).select("table_name").distinct().collect()}
        parts.append(S.declared_faults(wh.tables(*sorted(listed)), columns).select(F.lit(env).alias("env"), "*"))
    return reduce(DataFrame.unionByName, parts)
