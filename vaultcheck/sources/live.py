"""Catalogs of live databases: what their tables look like now, in the form of a stored snapshot.

Spark describes one table at a time. The descriptions are written to a table in batches and taken
apart there, so a database of thousands of tables never becomes one large plan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.declared import STORED_TYPES
from ..session import work_path
from .catalog import PRIMARY_KEY, PRIMARY_KEY_PROPERTY, CatalogSnapshot
from .warehouse import Warehouse

DESCRIBED = "env string, name string, description string, error string"
# The parts of Spark's JSON description that a catalog needs. Types stay JSON text.
DESCRIPTION = ("catalog_name string, schema_name string, table_name string, type string, view_text string, "
               "columns array<struct<name:string,type:string,nullable:boolean>>, table_properties map<string,string>")


def _quoted(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def describe_databases(spark: SparkSession, databases: dict[str, str], path: str, batch_size: int = 500,
                       parallelism: int = 8) -> DataFrame:
    """Write Spark's description of every table and view of ``databases`` (name by environment) below ``path``.

    Returns ``env``, ``name``, ``description`` (JSON) and ``error``: a table that can't be described keeps
    its row, with the message instead. Temporary views are left out.
    """
    def described(env: str, database: str, name: str) -> tuple:
        try:
            text = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(database, name)} AS JSON").first()[0]
            return env, name, text, None
        except Exception as err:
            return env, name, None, str(err)

    listed = [(env, database, r["tableName"]) for env, database in databases.items()
              for r in spark.sql(f"SHOW TABLES IN {_quoted(database)}").collect() if not r["isTemporary"]]
    with ThreadPoolExecutor(parallelism) as pool:
        for start in range(0, max(1, len(listed)), batch_size):
            rows = list(pool.map(lambda item: described(*item), listed[start:start + batch_size]))
            spark.createDataFrame(rows, DESCRIBED).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(DESCRIBED).parquet(path)


def _declared_type(described: Column) -> Column:
    """The warehouse's name of a described type; types it has no name for stay as described."""
    name = F.get_json_object(described, "$.name")
    out = F.when(name.isin("array", "map", "struct"), described)
    for declared, stored in STORED_TYPES.items():
        out = out.when(name == stored, declared)
    return out.otherwise(name)


def snapshot_of_descriptions(described: DataFrame, key_property: str = PRIMARY_KEY_PROPERTY) -> CatalogSnapshot:
    """Columns, keys and views from described tables, with the columns of the stored catalog tables.

    Keys come from the table property ``key_property``, comma-separated in key order, as Spark's file
    tables take no key constraint.
    """
    d = described.where("description is not null").select("env", F.from_json("description", DESCRIPTION).alias("d"))
    table = [F.col("d.table_name").alias("table_name")]
    place = [F.col("d.catalog_name").alias("table_catalog"), F.col("d.schema_name").alias("table_schema")]
    columns = d.select("env", *place, *table, F.posexplode("d.columns").alias("at", "c")).select(
        "env", "table_catalog", "table_schema", "table_name", F.col("c.name").alias("column_name"),
        (F.col("at") + 1).cast("bigint").alias("ordinal_position"),
        F.when(F.col("c.nullable"), "YES").otherwise("NO").alias("is_nullable"),
        _declared_type(F.col("c.type")).alias("data_type"))
    names = F.transform(F.split(F.element_at("d.table_properties", key_property), ","), lambda x: F.trim(x))
    keys = d.select("env", F.col("d.catalog_name").alias("constraint_catalog"), F.col("d.schema_name").alias("constraint_schema"),
                    F.concat("d.table_name", F.lit("_pk")).alias("constraint_name"), F.lit(PRIMARY_KEY).alias("constraint_type"),
                    *table, F.posexplode(F.filter(names, lambda x: x != "")).alias("at", "column_name")).withColumn(
        "ordinal_position", (F.col("at") + 1).cast("bigint")).withColumn(
        "position_in_unique_constraint", F.lit(None).cast("bigint")).drop("at")
    views = d.where("d.type = 'VIEW'").select("env", *place, *table, F.col("d.view_text").alias("view_definition"))
    return CatalogSnapshot(columns, keys, views)


def snapshot_from_spark_catalog(spark: SparkSession, databases: dict[str, str],
                                key_property: str = PRIMARY_KEY_PROPERTY) -> CatalogSnapshot:
    """Snapshot of live databases, given by environment."""
    described = describe_databases(spark, databases, work_path(spark, "descriptions", fresh=True))
    return snapshot_of_descriptions(described, key_property)


def store_snapshot(snapshot: CatalogSnapshot, folder: str) -> None:
    """Write a snapshot to a new folder, from where `CatalogSnapshot.read` takes it as a stored catalog."""
    for name, rows in (("catalog_columns", snapshot.columns), ("catalog_key_usage", snapshot.key_usage),
                       ("catalog_views", snapshot.views)):
        rows.write.parquet(f"{folder}/{name}.parquet")


@contextmanager
def attached(wh: Warehouse, names: list[str]) -> Iterator[str]:
    """A database in which the named tables of a warehouse folder can be queried while the block runs.

    The tables refer to the files where they lie; dropping the database leaves those alone.
    """
    spark, database = wh.spark, f"{wh.env}_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {_quoted(database)} LOCATION '{work_path(spark, 'databases', database)}'")
    try:
        with ThreadPoolExecutor(8) as pool:
            list(pool.map(lambda name: spark.catalog.createTable(
                _quoted(database, name), wh.path(name), source=wh.fmt), names))
        yield database
    finally:
        spark.sql(f"DROP DATABASE {_quoted(database)} CASCADE")
