"""Audit runs: contents against SQL, history behaviour and the combined report."""

import datetime as dt
from pathlib import Path

from vaultcheck.jobs import sql_statement
from vaultcheck.jobs import runs as J
from vaultcheck.plans import audits as A
from vaultcheck.plans.cases import ReconCase
from vaultcheck.sources.history import history_read, history_schema
from vaultcheck.sources.warehouse import Warehouse

from .oracle import assert_same


def test_primary_key_audit_run(spark, odd_dir):
    out = J.primary_key_audit_run(spark, odd_dir)
    assert out.columns == ["env", "run_ts", "table_name", "has_pks", "pk_duplicates"]
    assert_same(out.drop("env", "run_ts"), odd_dir, sql_statement("primary_key_audit"))


def test_temporal_audit_run(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        out = J.temporal_audit_run(spark, folder)
        assert_same(out.drop("env", "run_ts"), folder, sql_statement("temporal_audit"))


def test_check_history_append(spark, odd_dir):
    assert_same(J.check_history_append(spark, odd_dir), odd_dir,
                sql_statement("check_history_append"))


def test_rerun_replaces_only_its_own_rows(spark, sf001, tmp_path):
    wh = Warehouse(spark, sf001)
    path = str(tmp_path / "history")
    first, second = dt.datetime(2027, 1, 1, 6), dt.datetime(2027, 1, 2, 6)
    J.hash_id_audit_report(spark, wh, path, first)
    J.hash_id_audit_report(spark, wh, path, second)
    J.hash_id_audit_report(spark, wh, path, first)
    schema = history_schema(A.HASH_AUDIT_SCHEMA)
    hist = history_read(spark, path, schema)
    assert hist.count() == 10
    assert hist.groupBy("run_ts").count().filter("count != 5").count() == 0


def test_empty_history_reads_as_empty_table(spark, tmp_path):
    schema = history_schema(A.HASH_AUDIT_SCHEMA)
    hist = history_read(spark, str(tmp_path / "absent"), schema)
    assert hist.count() == 0
    assert hist.columns == ["env", "run_ts", "table_name", "hash_id_duplications", "run_id"]


def test_reconciliation_run_obeys_its_laws(spark, sf001):
    out = J.reconciliation_run(spark, sf001)
    rows = out.collect()
    assert len(rows) == 8
    assert {r.test_name for r in rows} == {c.name for c in A.CASES}
    for r in rows:
        assert r.diff_cnt == r.source_cnt - r.target_cnt
        assert r.diff_cnt == r.rows_diff_values_cnt - r.target_only_cnt
        assert r.env == "prod" and r.source == "epitrax"


def test_reconciliation_matches_case_queries(spark, sf001):
    from vaultcheck.jobs import reconcile as R
    rows = {r.test_name: r for r in A.reconciliation(Warehouse(spark, sf001)).collect()}
    small = R.case_conditions_small(spark, sf001).collect()
    src_only = sum(max(r.source_n - r.target_n, 0) for r in small)
    tgt_only = sum(max(r.target_n - r.source_n, 0) for r in small)
    assert rows["case_conditions_small"].rows_diff_values_cnt == src_only
    assert rows["case_conditions_small"].target_only_cnt == tgt_only


def test_warehouse_audit_isolates_a_broken_family(spark, sf001, tmp_path):
    envs = {"uat": Warehouse(spark, sf001, env="uat"),
            "prod": Warehouse(spark, str(tmp_path / "no_such_warehouse"), env="prod")}
    out = J.warehouse_audit(spark, envs, str(tmp_path / "run"), dt.datetime(2027, 1, 1))
    by_env = {r.env: r for r in out.groupBy("env").agg({"status": "collect_set"}).collect()}
    assert "error" in by_env["prod"][1]
    assert {"pass", "fail"} & set(by_env["uat"][1])
    checks = {r.check for r in out.filter("env = 'uat'").select("check").distinct().collect()}
    assert checks == set(J.FAMILIES) - set(J.DRIFT)
    drift = {r.check for r in out.filter("env = 'uat-prod'").select("check").distinct().collect()}
    assert drift == set(J.DRIFT)


def test_warehouse_audit_reports_cases_without_tables(spark, sf0001, tmp_path):
    held = [p for p in Path(sf0001).glob("*.parquet") if p.stem != "sat_person_address"]
    for path in held:
        (tmp_path / path.name).symlink_to(path)
    found = {(r.env, r.subject): r.status for r in J.warehouse_audit_run(spark, str(tmp_path)).where(
        "`check` = 'reconciliation' and metric is null").collect()}
    assert found["prod", "case_addresses"] == found["prod", "case_addresses_windowed"] == "error"
    assert found["uat", "case_conditions_large"] == "absent" and ("prod", "case_attribute_cohort") not in found


def test_warehouse_audit_cancels_a_family_that_hangs(spark, sf0001, tmp_path):
    def endless(wh):
        rows = wh.spark.range(0, 10**15, 1, 1).where("pmod(xxhash64(id), 1000003) = -1")
        return rows, rows

    out = J.warehouse_audit(spark, {"prod": Warehouse(spark, sf0001)}, str(tmp_path / "run"), dt.datetime(2027, 1, 1),
                            cases=[ReconCase("endless", endless)], limit=40)
    rows = {r.check: r for r in out.where("status = 'error'").collect()}
    assert list(rows) == ["reconciliation"] and "cancelled" in rows["reconciliation"].detail
    assert out.select("check").distinct().count() == len(J.FAMILIES)


def test_reconciliation_suite_covers_every_environment(spark, sf001, tmp_path):
    envs = {e: Warehouse(spark, sf001, env=e) for e in ("uat", "prod")}
    out = J.reconciliation_suite(spark, envs, str(tmp_path / "hist"), dt.datetime(2027, 1, 1),
                                 A.CASES[:2])
    got = sorted((r.env, r.test_name) for r in out.collect())
    assert got == sorted((e, c.name) for e in ("uat", "prod") for c in A.CASES[:2])


def test_batched_audit_retries_tables_and_names_the_broken_one(spark, sf001, tmp_path):
    import pytest
    from pyspark.sql import functions as F
    wh = Warehouse(spark, sf001)
    catalog = A.CatalogSnapshot.read(wh).env("prod")
    tables = {name: wh.table(name) for name in ("sat_person_profile", "sat_condition",
                                                 "sat_person_address")}
    # made-up failure: one table's hash column raises when it is read
    tables["sat_condition"] = tables["sat_condition"].withColumn(
        "hash_id", F.when(F.col("hash_id").isNull() | F.col("hash_id").isNotNull(),
                          F.raise_error(F.lit("unreadable table"))).cast("string"))
    path = str(tmp_path / "hist")
    with pytest.raises(RuntimeError, match="sat_condition"):
        J.record_in_batches(spark, lambda sub: A.hash_id_audit(sub, catalog), tables, path,
                            "prod", dt.datetime(2027, 1, 1), batch_size=2)
    schema = history_schema(A.HASH_AUDIT_SCHEMA)
    kept = sorted(r.table_name for r in history_read(spark, path, schema).collect())
    assert kept == ["sat_person_address", "sat_person_profile"]


def test_case_differences_explain_the_summary(spark, sf001):
    rows = {r.test_name: r for r in A.reconciliation(Warehouse(spark, sf001)).collect()}
    wh = Warehouse(spark, sf001)
    for case in A.CASES:
        diff = A.case_differences(case, wh)
        summary = rows[case.name]
        if case.keys:
            missing = diff.filter("status = 'missing'").groupBy().sum("source_n").first()[0] or 0
            assert missing <= summary.rows_diff_values_cnt
        else:
            got = diff.selectExpr("sum(greatest(source_n - target_n, 0))").first()[0] or 0
            assert got == summary.rows_diff_values_cnt


def test_schema_constants_are_not_mutated(spark, sf001):
    before = list(A.HASH_AUDIT_SCHEMA.names)
    J.check_history_append(spark, sf001)
    assert A.HASH_AUDIT_SCHEMA.names == before == ["table_name", "hash_id_duplications"]


def _copy_tables(spark, source, folder, change):
    """The warehouse's tables in a new folder; ``change`` maps a name to what is stored instead."""
    for name in Warehouse(spark, source).names():
        if name.startswith(("src_", "sat_", "link_", "catalog_", "uat_")):
            table = spark.read.parquet(f"{source}/{name}.parquet")
            change.get(name, lambda df: df)(table).write.parquet(f"{folder}/{name}.parquet")


def test_audits_cover_every_catalogued_table(spark, sf0001, tmp_path):
    """A sixth satellite is audited once it is stored and catalogued, and an empty one keeps its row."""
    from pyspark.sql import functions as F
    like = "sat_person_profile"

    def with_new(df):
        return df.unionByName(df.where(F.col("table_name") == like).withColumn("table_name", F.lit("sat_new")))

    _copy_tables(spark, sf0001, tmp_path, {
        "catalog_columns": with_new, "catalog_key_usage": with_new,
        "sat_person_address": lambda df: df.limit(0)})
    spark.read.parquet(f"{sf0001}/{like}.parquet").write.parquet(f"{tmp_path}/sat_new.parquet")
    folder = str(tmp_path)
    hashes = {r.table_name: r.hash_id_duplications for r in J.hash_id_audit_run(spark, folder).collect()}
    assert len(hashes) == 6 and hashes["sat_new"] == hashes[like]
    assert "sat_new" in {r.table_name for r in J.primary_key_audit_run(spark, folder).collect()}
    faults = {r.table_name: r for r in J.temporal_audit_run(spark, folder).collect()}
    assert faults["sat_new"].end_in_future == faults[like].end_in_future
    assert [faults["sat_person_address"][c] for c in A.TEMPORAL_AUDIT_SCHEMA.names[1:]] == [0] * 5


def test_type_check_reads_the_stored_columns(spark, sf0001, tmp_path):
    from vaultcheck.jobs import reconcile as R
    _copy_tables(spark, sf0001, tmp_path, {"src_person": lambda df: df.withColumn(
        "birth_date", df["birth_date"].cast("string")).drop("last_name")})
    found = {tuple(r) for r in R.recon_types(spark, str(tmp_path)).collect()}
    assert found == {("birth_country", None, "string"), ("birth_date", "string", "date"),
                     ("death_date", "timestamp_ntz", "date"), ("last_name", None, "string")}
    assert R.recon_summary(spark, str(tmp_path)).first()["mismatched_col_cnt"] == 2


def test_warehouse_audit_reads_each_environment(spark, sf0001):
    rows = J.warehouse_audit_run(spark, sf0001).where("`check` = 'reconciliation' and metric = 'source_cnt'").collect()
    counts = {(r.env, r.subject): r.value for r in rows}
    uat = {subject: n for (env, subject), n in counts.items() if env == "uat"}
    assert uat and uat != {subject: counts["prod", subject] for subject in uat}


TWO_SESSIONS = """
import sys
from vaultcheck.jobs import runs, streams
from vaultcheck.session import build_session, warehouse_path
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": sys.argv[2]})
late = streams.stream_late_loads(spark, sys.argv[1]).count()
runs.hash_id_audit_run(spark, sys.argv[1])
history = warehouse_path(spark, sys.argv[1], "history") + "/hash_id_checks"
state = streams.state_folder(spark, sys.argv[1], "late_loads", "sat_person_profile")
print("FOUND", late, spark.read.parquet(history).select("run_ts").distinct().count(),
      spark.read.parquet(state + "/table").select("batch_id").distinct().count())
"""


def test_results_outlast_the_session(sf0001, tmp_path):
    """A second session adds to the first one's history, and its stream finds nothing new to read."""
    import os
    import subprocess
    import sys
    from pathlib import Path
    env = os.environ | {"PYTHONPATH": str(Path(J.__file__).parents[2])}
    found = [subprocess.run([sys.executable, "-c", TWO_SESSIONS, sf0001, str(tmp_path)], env=env, check=True,
                            capture_output=True, text=True).stdout.split("FOUND")[1].split() for _ in range(2)]
    assert [run[1] for run in found] == ["1", "2"]
    assert found[0][0] == found[1][0] and found[0][2] == found[1][2]
