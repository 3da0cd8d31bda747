"""Repair, tracing, backfill, declared schemas and SQL cases against plain SQL and hand-worked rows."""

import datetime as dt

import pytest

from vaultcheck.jobs import catalog, sql_cases, sql_statement, upkeep
from vaultcheck.operators.declared import declared_faults
from vaultcheck.operators.repair import repair_history
from vaultcheck.plans.sql_cases import SqlCase
from vaultcheck.sources.warehouse import Warehouse

from .oracle import assert_same

JOBS = {"lost_load_months": upkeep.lost_load_months, "satellite_repair_run": upkeep.satellite_repair_run,
        "check_history_backfill": upkeep.check_history_backfill, "sql_case_run": sql_cases.sql_case_run,
        "sql_suite_run": sql_cases.sql_suite_run, "broken_views": catalog.broken_views,
        "person_reload_run": upkeep.person_reload_run}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_statement(spark, sf001, odd_dir, name):
    for folder in (sf001, odd_dir):
        assert_same(JOBS[name](spark, folder), folder, sql_statement(name))


def test_repairing_again_changes_nothing(spark, odd_dir):
    as_of = dt.datetime(2027, 1, 1)
    rows = spark.read.parquet(f"{odd_dir}/sat_person_profile.parquet")
    once = repair_history(rows, ["h_person_sid", "record_owner"], as_of).checkpoint()
    twice = repair_history(once, ["h_person_sid", "record_owner"], as_of)
    assert once.columns == rows.columns and once.count() > 0
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_declared_faults_of_each_kind(spark):
    stored = spark.createDataFrame([(1, "a", None), (2, None, None)], "id long, name string, extra int")
    declared = spark.createDataFrame(
        [("t", "id", "STRING", "NO"), ("t", "name", "STRING", "NO"), ("t", "gone", "DATE", "YES"), ("other", "x", "DATE", "NO")],
        "table_name string, column_name string, data_type string, is_nullable string")
    found = {tuple(r) for r in declared_faults({"t": stored, "unlisted": stored}, declared).collect()}
    assert found == {("t", "id", "type", None), ("t", "name", "nulls", 1), ("t", "gone", "not_stored", None),
                     ("t", "extra", "not_declared", None)}


def test_declared_schema_audit_checks_vault_tables_of_both_environments(spark, sf001):
    found = catalog.declared_schema_audit(spark, sf001)
    assert found.columns == ["env", "table_name", "column_name", "fault", "null_cnt"]
    assert {r[0] for r in found.select("table_name").distinct().collect()} <= set(upkeep.HUB_KEYS)


def test_cases_of_one_stamp_are_all_kept(spark, sf0001, tmp_path):
    wh, run_ts = Warehouse(spark, sf0001), dt.datetime(2027, 1, 1)
    ids = SqlCase("epitrax", "ids", "SELECT id FROM src_person", "SELECT id FROM src_person LIMIT 1")
    names = SqlCase("epitrax", "names/of all", "SELECT 1/0 AS n FROM src_person", "SELECT 1 AS n")
    run = lambda *cases: sql_cases.sql_case_report(spark, {"prod": wh}, list(cases), str(tmp_path / "history"), run_ts.date(), run_ts).collect()
    first, = run(ids)
    failed, = run(names)
    assert first["status"] == "ok" and first["rows_diff_values_cnt"] == first["source_cnt"] - 1
    # Fails only when it runs, not when it is planned.
    assert failed["status"] == "error" and failed["source_cnt"] is None and "DIVIDE_BY_ZERO" in failed["detail"]
    run(ids)
    kept = spark.read.parquet(str(tmp_path / "history"))
    assert sorted(r["test_name"] for r in kept.collect()) == ["ids", "names/of all"]
