"""Streaming jobs: final tables against batch SQL, independent of arrival order and restarts."""

import shutil

import pytest
from pyspark.sql import functions as F

from vaultcheck.jobs import sql_statement
from vaultcheck.jobs import streams as J
from vaultcheck.sources.schemas import SCHEMAS
from vaultcheck.streaming.loads import read_table_stream

from .oracle import assert_same

NAMES = ["stream_load_volume", "stream_hash_duplicates", "stream_late_loads",
         "current_state_upsert"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_batch_sql(spark, sf001, name):
    assert_same(getattr(J, name)(spark, sf001), sf001, sql_statement(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_batch_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(J, name)(spark, odd_dir), odd_dir, sql_statement(name))


def _split(spark, folder, table, dest, parts, seed):
    """Copy a table as ``parts`` files of randomly ordered rows."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    (df.orderBy(F.rand(seed)).repartition(parts, F.rand(seed + 1))
       .write.mode("overwrite").parquet(dest))
    return sorted(p for p in __import__("os").listdir(dest) if p.endswith(".parquet"))


RUNNERS = {
    "stream_load_volume": (J.run_load_volume, "sat_person_profile"),
    "stream_hash_duplicates": (J.run_hash_duplicates, "sat_person_condition"),
    "stream_late_loads": (J.run_late_loads, "sat_person_profile"),
    "current_state_upsert": (J.run_current_state, "sat_person_profile"),
}


@pytest.mark.parametrize("name", NAMES)
def test_restart_resumes_without_loss_or_double_count(spark, odd_dir, tmp_path, name):
    import shutil
    run, table = RUNNERS[name]
    staged = tmp_path / "staged"
    files = _split(spark, odd_dir, table, str(staged), 6, 7)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    state = str(tmp_path / "state")

    def arrive(names):
        for n in names:
            shutil.copy(staged / n, incoming / n)

    def stream():
        return read_table_stream(spark, str(incoming), "*.parquet", SCHEMAS[table],
                                 files_per_batch=1)

    arrive(files[:3])
    run(spark, stream(), state)            # first run: three batches, then the query stops
    arrive(files[3:])
    log = run(spark, stream(), state)      # restart on the same checkpoint: only new files
    batches = log._log(spark).select("batch_id").distinct().count()
    assert batches >= 4
    assert_same(log.read(spark), odd_dir, sql_statement(name))


def test_a_table_stored_as_a_folder_streams_too(spark, odd_dir, tmp_path):
    from vaultcheck.sources.warehouse import Warehouse
    root = tmp_path / "wh"
    _split(spark, odd_dir, "sat_person_condition", str(root / "sat_person_condition.parquet"), 4, 3)
    log = J.run_hash_duplicates(spark, Warehouse(spark, str(root)).stream(
        "sat_person_condition", files_per_batch=2), str(tmp_path / "state"))
    assert_same(log.read(spark), odd_dir, sql_statement("stream_hash_duplicates"))


def test_late_older_version_never_replaces_a_newer_one(spark, tmp_path):
    import datetime as dt
    from pyspark.sql.types import StructType
    schema = StructType([f for f in SCHEMAS["sat_person_profile"].fields])
    t0 = dt.datetime(2024, 1, 1)

    def version(start, load, name):
        return ("h1", 1, None, None, name, "x", None, None, None, "CDB", "epitrax", start, None,
                load, f"hash-{name}")

    incoming = tmp_path / "incoming"
    newer = spark.createDataFrame([version(t0 + dt.timedelta(days=2), t0, "newer")], schema)
    older = spark.createDataFrame([version(t0, t0 + dt.timedelta(days=5), "older"),
                                   version(None, None, "no_start")], schema)
    newer.coalesce(1).write.parquet(str(incoming / "a"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true") \
        .parquet(str(incoming))
    J.run_current_state(spark, stream, str(tmp_path / "state"))
    older.coalesce(1).write.parquet(str(incoming / "b"))
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true") \
        .parquet(str(incoming))
    log = J.run_current_state(spark, stream, str(tmp_path / "state"))
    rows = log.read(spark).collect()
    assert [(r.h_person_sid, r.first_name) for r in rows] == [("h1", "newer")]


@pytest.mark.parametrize("name", NAMES)
def test_a_replaced_file_is_read_anew(spark, odd_dir, sf0001, tmp_path, name):
    tables = ("sat_person_profile", "sat_person_condition")
    for folder in (odd_dir, sf0001):
        for table in tables:
            shutil.copyfile(f"{folder}/{table}.parquet", tmp_path / f"{table}.parquet")
        for _ in range(2):
            assert_same(getattr(J, name)(spark, str(tmp_path)), folder, sql_statement(name))
