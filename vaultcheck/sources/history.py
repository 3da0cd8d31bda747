"""Check histories and reports.

A history is an append-only Parquet table partitioned by environment and run.
Appending a run writes only that run's partition, with dynamic partition
overwrite, so a rerun with the same stamp replaces its own rows and leaves every
other run untouched; no file is ever rewritten whole. Reports are overwritten CSV
folders with a header row, list values written as JSON text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, MapType, StringType, StructField, StructType,
                               TimestampNTZType)

from ..functions.columns import literal_frame
from ..functions.time import ntz

RUN_ID = "run_id"


def run_id(run_ts: dt.datetime) -> str:
    """Folder-safe name of a run stamp."""
    return run_ts.strftime("%Y%m%dT%H%M%S")


def history_schema(result_schema: StructType) -> StructType:
    """A result's schema as stored: ``env`` and ``run_ts`` first, ``run_id`` partition last.

    ``result_schema`` may or may not carry the stamp columns already.
    """
    fields = [StructField("env", StringType()), StructField("run_ts", TimestampNTZType())]
    fields += [f for f in result_schema.fields if f.name not in ("env", "run_ts", RUN_ID)]
    return StructType(fields + [StructField(RUN_ID, StringType())])


def history_read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The history at ``path``; an empty table with ``schema`` when none was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return literal_frame(spark, [], schema)


def stamp(df: DataFrame, env: str, run_ts: dt.datetime) -> DataFrame:
    """Label results with their environment and the run's stamp."""
    return df.select(F.lit(env).alias("env"), ntz(run_ts).alias("run_ts"),
                     *[c for c in df.columns if c not in ("env", "run_ts")])


def history_append(df: DataFrame, path: str, run_ts: dt.datetime | None = None, by: tuple[str, ...] = ()) -> None:
    """Add stamped rows (with an ``env`` column) to the history at ``path``.

    Partitions are (env, run_id); only the partitions present in ``df`` are
    replaced, so rerunning a stamp does not duplicate rows. Without ``run_ts`` the rows
    belong to the runs that their own ``run_ts`` column names. ``by`` names columns that tell results of
    the same stamp apart: they partition the history too, so that one does not replace the other.
    """
    run = F.lit(run_id(run_ts)) if run_ts else F.date_format("run_ts", "yyyyMMdd'T'HHmmss")
    (df.withColumn(RUN_ID, run)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("env", RUN_ID, *by)
       .parquet(path))


def run_rows(spark: SparkSession, path: str, schema: StructType, env: str,
             run_ts: dt.datetime) -> DataFrame:
    """The rows of one run read back from the history, without the partition column."""
    hist = history_read(spark, path, schema)
    return (hist.filter((F.col("env") == env) & (F.col(RUN_ID) == run_id(run_ts)))
                .drop(RUN_ID))


def _csv_safe(df: DataFrame) -> DataFrame:
    """Lists, maps and structs as JSON text, since CSV holds only flat values."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


# CSV settings of reports, used for writing and reading alike: quotes doubled inside
# quoted fields (as spreadsheet tools expect), field edges kept, records that span
# lines (view texts) read whole, and NULL written as \N so it differs from "".
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "nullValue": "\\N"}


def report_export(df: DataFrame, path: str) -> None:
    """Overwrite a CSV report (a folder of part files) with a header row."""
    _csv_safe(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def report_read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A CSV report; with ``schema``, columns take its types and JSON lists become lists."""
    if schema is None:
        return spark.read.options(**CSV_OPTIONS).csv(path)
    # Read every column as text by name, so an empty report (no header) still has them.
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = spark.read.schema(text).options(**CSV_OPTIONS).csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
