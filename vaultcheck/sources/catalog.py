"""Catalog snapshots: the column, key and view inventory of environments.

A snapshot is three ordinary DataFrames shaped like a warehouse's information
schema, each with an ``env`` column, so the drift operators compare two live
environments or two stored snapshots of any size with joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import literal_frame
from .warehouse import Warehouse

PRIMARY_KEY = "PRIMARY KEY"


@dataclass
class CatalogSnapshot:
    columns: DataFrame      # env, table_name, column_name, ordinal_position, data_type, ...
    key_usage: DataFrame    # env, constraint_name, constraint_type, table_name, column_name, ordinal_position, ...
    views: DataFrame        # env, table_name, view_definition, ...

    @classmethod
    def read(cls, warehouse: Warehouse) -> "CatalogSnapshot":
        return cls(warehouse.table("catalog_columns"), warehouse.table("catalog_key_usage"),
                   warehouse.table("catalog_views"))

    def env(self, env: str) -> "CatalogSnapshot":
        """The rows of one environment."""
        pick = F.col("env") == F.lit(env)
        return CatalogSnapshot(self.columns.filter(pick), self.key_usage.filter(pick),
                               self.views.filter(pick))

    def primary_key_usage(self) -> DataFrame:
        """Key-usage rows of primary keys only; foreign keys never define a table's key."""
        return self.key_usage.filter(F.col("constraint_type") == F.lit(PRIMARY_KEY))


CONSTRAINT_ID = ("constraint_catalog", "constraint_schema", "constraint_name",
                 "table_catalog", "table_schema", "table_name")


def snapshot_from_information_schema(columns: DataFrame, key_column_usage: DataFrame,
                                     table_constraints: DataFrame, views: DataFrame,
                                     env: str | None = None) -> CatalogSnapshot:
    """A snapshot from a warehouse's information-schema tables.

    Key-column usage has no constraint type of its own: it is joined to the table
    constraints on the six identifying columns, after keeping only primary keys
    there, so a column in both a primary and a foreign key is listed once per key.
    With ``env``, an ``env`` column is added to all three frames.
    """
    pk = (table_constraints.filter(F.col("constraint_type") == F.lit(PRIMARY_KEY))
          .select(*CONSTRAINT_ID, "constraint_type"))
    usage = key_column_usage.join(pk, list(CONSTRAINT_ID))
    if env is not None:
        columns, usage, views = (df.withColumn("env", F.lit(env)) for df in (columns, usage, views))
    return CatalogSnapshot(columns, usage, views)


def snapshot_from_frames(spark: SparkSession, env: str, frames: dict[str, DataFrame],
                         primary_keys: dict[str, list[str]] | None = None,
                         views: dict[str, str] | None = None) -> CatalogSnapshot:
    """Build a snapshot from DataFrame schemas, declared keys and view texts.

    Spark's session catalog has no information schema and its Parquet tables
    take no primary-key constraint, so keys come from the caller. Only metadata
    is collected: one row per column, never table rows.
    """
    primary_keys = primary_keys or {}
    col_rows, key_rows = [], []
    for table, df in frames.items():
        for pos, fld in enumerate(df.schema.fields, start=1):
            col_rows.append((env, table, fld.name, pos, "YES" if fld.nullable else "NO",
                             fld.dataType.simpleString()))
        for pos, col in enumerate(primary_keys.get(table, []), start=1):
            key_rows.append((env, f"{table}_pk", PRIMARY_KEY, table, col, pos))
    columns = literal_frame(
        spark, col_rows, "env string, table_name string, column_name string, "
                         "ordinal_position bigint, is_nullable string, data_type string")
    keys = literal_frame(
        spark, key_rows, "env string, constraint_name string, constraint_type string, "
                         "table_name string, column_name string, ordinal_position bigint")
    view_df = literal_frame(
        spark, [(env, name, text) for name, text in (views or {}).items()],
        "env string, table_name string, view_definition string")
    return CatalogSnapshot(columns, keys, view_df)


PRIMARY_KEY_PROPERTY = "vaultcheck.primary_key"


def union_snapshots(*snapshots: CatalogSnapshot) -> CatalogSnapshot:
    """Several environments' snapshots as one, to compare them."""
    first, rest = snapshots[0], snapshots[1:]
    cols, keys, views = first.columns, first.key_usage, first.views
    for s in rest:
        cols = cols.unionByName(s.columns, allowMissingColumns=True)
        keys = keys.unionByName(s.key_usage, allowMissingColumns=True)
        views = views.unionByName(s.views, allowMissingColumns=True)
    return CatalogSnapshot(cols, keys, views)
