"""Warehouse access and look-back windows."""

import datetime as dt

from vaultcheck.functions.time import OPEN_WINDOW, in_window, window_bounds
from vaultcheck.sources.warehouse import Warehouse

from .oracle import duckdb_rows


def test_sql_with_bound_parameters(spark, sf001):
    wh = Warehouse(spark, sf001)
    got = wh.sql("SELECT count(*) AS n FROM src_person WHERE created_at >= :lo",
                 args={"lo": dt.datetime(2026, 1, 1)}, tables=("src_person",)).first().n
    (want,), = duckdb_rows(sf001, "SELECT count(*) FROM src_person "
                                  "WHERE created_at >= TIMESTAMP '2026-01-01'")[1]
    assert got == want


def test_declared_schema_is_used(spark, sf001):
    df = Warehouse(spark, sf001).table("sat_person_profile")
    assert df.schema["effective_end_dt"].dataType.simpleString() == "timestamp_ntz"


def test_window_bounds_are_inclusive_and_nulls_fall_out(spark):
    as_of = dt.date(2026, 12, 31)
    lo, hi = window_bounds(as_of, 30)
    assert (lo, hi) == (dt.date(2026, 12, 1), as_of)
    assert window_bounds(as_of, 30, enabled=False) == OPEN_WINDOW
    rows = [(dt.datetime(2026, 12, 1, 0, 0),), (dt.datetime(2026, 11, 30, 23, 59, 59),),
            (dt.datetime(2026, 12, 31, 23, 59, 59),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert [r[0] is True for r in df.select(in_window("t", (lo, hi))).collect()] == [
        True, False, True, False]
    assert df.filter(in_window("t", (lo, hi))).count() == 2


def test_warehouse_from_a_spark_catalog(spark, odd_dir, tmp_path):
    from vaultcheck.jobs.streams import run_late_loads
    from vaultcheck.operators import uniqueness as U
    db = "vaultcheck_wh_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path / db}'")
    spark.read.parquet(f"{odd_dir}/sat_person_profile.parquet").write.saveAsTable(
        f"{db}.sat_person_profile")
    wh = Warehouse.from_catalog(spark, db)
    by_name = U.hash_duplicates(wh.table("sat_person_profile")).first()[0]
    by_path = U.hash_duplicates(Warehouse(spark, odd_dir).table("sat_person_profile")).first()[0]
    assert by_name == by_path
    log = run_late_loads(spark, wh.stream("sat_person_profile"), str(tmp_path / "state"))
    assert log.read(spark).count() > 0
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_jobs_accept_a_catalog_database(spark, odd_dir, tmp_path):
    from vaultcheck.jobs import integrity
    db = "vaultcheck_jobs_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path / db}'")
    spark.read.parquet(f"{odd_dir}/sat_person_profile.parquet").write.saveAsTable(
        f"{db}.sat_person_profile")
    by_name = integrity.interval_gaps(spark, f"catalog:{db}").first()[0]
    by_path = integrity.interval_gaps(spark, odd_dir).first()[0]
    assert by_name == by_path
    spark.sql(f"DROP DATABASE {db} CASCADE")
