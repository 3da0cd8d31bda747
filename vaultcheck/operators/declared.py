"""Stored tables and view texts held against what the catalog declares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import literal_frame

# Warehouse type names and the Spark types that store them; NUMERIC is a decimal of any precision.
STORED_TYPES = {"STRING": "string", "INT64": "bigint", "DATE": "date", "DATETIME": "timestamp_ntz",
                "BOOL": "boolean", "FLOAT64": "double", "NUMERIC": "decimal"}

FAULTS = "table_name string, column_name string, fault string, null_cnt bigint"


def declared_faults(tables: dict[str, DataFrame], columns: DataFrame) -> DataFrame:
    """Where stored tables depart from one environment's catalogued ``columns``.

    One row per table, column and fault: ``not_stored``, ``not_declared``, ``type``, or ``nulls``
    with the number of NULLs in a column declared as required. Tables that the catalog does not
    list are left out. Only the catalog rows of ``tables`` come to the driver; each
    table is scanned once, over its required columns alone.
    """
    declared: dict[str, dict] = {}
    for r in columns.where(F.col("table_name").isin(list(tables))).select(
            "table_name", "column_name", "data_type", "is_nullable").collect():
        declared.setdefault(r["table_name"], {})[r["column_name"]] = r
    faults, scans = [], []
    for table, wanted in sorted(declared.items()):
        stored = {f.name: f.dataType.simpleString().split("(")[0] for f in tables[table].schema.fields}
        faults += [(table, c, "not_stored", None) for c in wanted if c not in stored]
        faults += [(table, c, "not_declared", None) for c in stored if c not in wanted]
        faults += [(table, c, "type", None) for c, r in wanted.items()
                   if c in stored and STORED_TYPES.get(r["data_type"]) != stored[c]]
        required = [c for c, r in wanted.items() if c in stored and r["is_nullable"] == "NO"]
        if required:
            counts = tables[table].agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                                         for i, c in enumerate(required)])
            listed = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_cnt"))
                                         for i, c in enumerate(required)]))
            scans.append(counts.select(listed.alias("c")).where("c.null_cnt > 0").select(
                F.lit(table).alias("table_name"), "c.column_name", F.lit("nulls").alias("fault"), "c.null_cnt"))
    return reduce(DataFrame.unionByName, scans, literal_frame(columns.sparkSession, faults, FAULTS))


def broken_references(views: DataFrame, columns: DataFrame, dataset: str = "raw_vault") -> DataFrame:
    """Tables and columns that view texts use but their own environment's catalog lacks.

    A text names a table as `dataset.table` in backquotes, followed by its alias, and a column
    as alias.column. A missing table is one row with a NULL column; its columns are not listed.
    Tables compare exactly, aliases and columns in any letter case.
    """
    named = rf"`{dataset}\.(\w+)`(?:\s*(?:(?i:as)\s+)?(\w+))?"
    text = F.col("view_definition")
    views = views.select("env", F.col("table_name").alias("view_name"), "view_definition")
    refs = views.select("env", "view_name", F.explode(F.arrays_zip(
        F.regexp_extract_all(text, F.lit(named), F.lit(1)).alias("t"),
        F.regexp_extract_all(text, F.lit(named), F.lit(2)).alias("a"))).alias("r")).select(
        "env", "view_name", F.col("r.t").alias("table_name"), F.lower("r.a").alias("alias")).distinct()
    used = F.regexp_extract_all(F.regexp_replace(text, "`[^`]*`", " "), F.lit(r"(\w+\.\w+)"), F.lit(1))
    uses = views.select("env", "view_name", F.explode(used).alias("u")).select(
        "env", "view_name", F.lower(F.substring_index("u", ".", 1)).alias("alias"),
        F.lower(F.substring_index("u", ".", -1)).alias("column_name")).distinct()

    known = columns.select("env", "table_name").distinct()
    no_table = refs.join(known, ["env", "table_name"], "left_anti").select(
        "env", "view_name", "table_name", F.lit(None).cast("string").alias("column_name")).distinct()
    stored = columns.select("env", "table_name", F.lower("column_name").alias("column_name"))
    no_column = (refs.join(known, ["env", "table_name"], "left_semi").join(uses, ["env", "view_name", "alias"])
                 .join(stored, ["env", "table_name", "column_name"], "left_anti")
                 .select("env", "view_name", "table_name", "column_name").distinct())
    return no_table.unionByName(no_column)
