"""Streaming reports: a satellite's files are read as a stream and the results kept in a table.

Each job runs its query until the files present are consumed (an available-now
trigger) and returns the result table. Progress and results are kept in one folder
per warehouse and job, so a job that is started again reads only new files. A table that is one
file is replaced as a whole by its next load; a stream would take the new file for the old one, so
each version of such a file has progress and results of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import warehouse_path
from ..sources.warehouse import Warehouse
from ..streaming import loads as L
from ..streaming.upsert_log import UpsertLog

# Entity and version order of the person current-state table.
ENTITY = ["h_person_sid", "record_owner"]
VERSION = ["effective_start_dt", "load_dt", "hash_id"]
STATE_COLS = ["record_source_person_id", "first_name", "last_name", "effective_start_dt",
              "effective_end_dt", "load_dt", "hash_id"]
# Files per micro-batch: a backlog is consumed in bounded batches, each committed on its own.
FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    return Warehouse.open(spark, warehouse_dir).stream(table, files_per_batch=FILES_PER_BATCH)


def state_folder(spark: SparkSession, warehouse_dir: str, job: str, table: str) -> str:
    """Where a job keeps its progress and results for the table as it is stored now."""
    version = Warehouse.open(spark, warehouse_dir).file_version(table)
    return warehouse_path(spark, warehouse_dir, "streams", job) + (f"/{version}" if version else "")


def run_load_volume(spark: SparkSession, rows: DataFrame, folder: str) -> UpsertLog:
    agg = L.load_volume(rows)
    log = UpsertLog(f"{folder}/table", ["load_date", "record_source", "record_owner"], agg.schema)
    L.run_aggregate(agg, log, f"{folder}/checkpoint")
    return log


def stream_load_volume(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows loaded per load date, source and owner, counted as the profile satellite streams in."""
    folder = state_folder(spark, warehouse_dir, "load_volume", "sat_person_profile")
    return run_load_volume(spark, _stream(spark, warehouse_dir, "sat_person_profile"),
                           folder).read(spark)


def run_hash_duplicates(spark: SparkSession, rows: DataFrame, folder: str) -> UpsertLog:
    agg = L.hash_occurrences(rows)
    log = UpsertLog(f"{folder}/table", ["hash_id"], agg.schema)
    L.run_aggregate(agg, log, f"{folder}/checkpoint", keep=lambda b: b.filter("row_cnt > 1"))
    return log


def stream_hash_duplicates(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Row-hash values seen more than once while the case satellite streams in."""
    folder = state_folder(spark, warehouse_dir, "hash_duplicates", "sat_person_condition")
    return run_hash_duplicates(spark, _stream(spark, warehouse_dir, "sat_person_condition"),
                               folder).read(spark)


def run_late_loads(spark: SparkSession, rows: DataFrame, folder: str) -> UpsertLog:
    agg = L.late_loads(rows)
    log = UpsertLog(f"{folder}/table", ["record_owner"], agg.schema)
    L.run_aggregate(agg, log, f"{folder}/checkpoint")
    return log


def stream_late_loads(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per owner: versions loaded more than a day after taking effect, as the profiles stream in."""
    folder = state_folder(spark, warehouse_dir, "late_loads", "sat_person_profile")
    return run_late_loads(spark, _stream(spark, warehouse_dir, "sat_person_profile"),
                          folder).read(spark)


def run_current_state(spark: SparkSession, rows: DataFrame, folder: str) -> UpsertLog:
    schema = rows.select(*ENTITY, *STATE_COLS).schema
    order = F.struct(*[F.col(c) for c in VERSION],
                     *[F.col(c) for c in STATE_COLS if c not in VERSION])
    log = UpsertLog(f"{folder}/table", ENTITY, schema, version=order)
    L.current_state(rows.select(*ENTITY, *STATE_COLS), log, f"{folder}/checkpoint", ENTITY,
                    VERSION, STATE_COLS)
    return log


def current_state_upsert(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Current-state table of vault persons, one row per entity, upserted batch by batch."""
    folder = state_folder(spark, warehouse_dir, "current_state", "sat_person_profile")
    return run_current_state(spark, _stream(spark, warehouse_dir, "sat_person_profile"),
                             folder).read(spark)
