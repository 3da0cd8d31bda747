"""Live databases and undeclared keys: what is found equals what brute force finds."""

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from vaultcheck.jobs import discovery as J
from vaultcheck.operators import drift as D
from vaultcheck.operators.keys import shortest_keys
from vaultcheck.plans.audits import primary_key_audit
from vaultcheck.plans.live import audit_by_columns, can_be_audited
from vaultcheck.sources.live import describe_databases, snapshot_from_spark_catalog, snapshot_of_descriptions


def keys_by_hand(rows, names):
    different = set(rows)
    for size in range(1, len(names) + 1):
        keys = [c for c in combinations(range(len(names)), size) if len({tuple(r[i] for i in c) for r in different}) == len(different)]
        if keys:
            return sorted(sorted(names[i] for i in c) for c in keys), len(rows) - len(different)


@pytest.mark.parametrize("seed", range(4))
def test_shortest_keys_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    names = ["b", "A", "c d", "e", "f"]
    rows = [tuple(rnd.choice([None, "", "x", "X", "y "][:1 + rnd.randint(1, 4)]) for _ in names) for _ in range(4 + 12 * seed)]
    rows += rows[:3]
    table = spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))
    assert shortest_keys(table) == keys_by_hand(rows, names)


def test_shortest_keys_of_empty_and_single_valued_tables(spark):
    assert shortest_keys(spark.createDataFrame([], "a int, b int")) == ([], 0)
    assert shortest_keys(spark.createDataFrame([(None, 1)] * 5, "a int, b int")) == ([["a"], ["b"]], 4)
    # Each column is NULL where the other is not, so both are needed.
    apart = spark.range(400).select(F.when(F.col("id") % 2 == 0, F.col("id") % 300).alias("a"), F.when(F.col("id") % 2 == 1, F.col("id")).alias("b"),
                                    F.lit(1).alias("c"))
    assert shortest_keys(apart.dropDuplicates()) == ([["a", "b"]], 0)


def test_discovered_keys_serve_the_key_audit(spark, odd_dir):
    found = {(r["table_name"], tuple(r["key_columns"])): r["repeated_row_cnt"] for r in J.key_discovery_run(spark, odd_dir).collect()}
    catalog = J.discovered_catalog(spark, odd_dir)
    tables = {t: spark.read.parquet(f"{odd_dir}/{t}.parquet") for t, _ in found}
    audited = {r["table_name"]: r for r in primary_key_audit(tables, catalog).collect()}
    for (table, _), repeated in found.items():
        assert audited[table]["has_pks"] and (audited[table]["pk_duplicates"] > 0) == (repeated > 0)


VERSIONS = "hash_id string, effective_start_dt timestamp_ntz, effective_end_dt timestamp_ntz"
DAY = dt.datetime(2026, 1, 1)


def test_audit_by_columns(spark):
    late = dt.datetime(2028, 1, 1)
    full = spark.createDataFrame([("a", DAY, DAY), ("a", DAY, late), (None, late, DAY), (None, None, DAY), ("b", DAY, None)], VERSIONS)
    rows = {r["table_name"]: tuple(r)[1:] for r in audit_by_columns({
        "full": full, "hash": full.select("hash_id"), "versions": full.drop("hash_id"), "empty": full.limit(0)}, dt.datetime(2027, 1, 1)).collect()}
    assert rows == {"full": (3, 5, 2, 2, 1), "hash": (1, 5, 2, None, None), "versions": (2, 5, None, 2, 1), "empty": (3, 0, 0, 0, 0)}
    assert not can_be_audited(["HASH_ID", "effective_start_dt"])


def test_live_audit_finds_tables_added_later(spark, tmp_path):
    spark.sql(f"CREATE DATABASE live_test LOCATION '{tmp_path / 'db'}'")
    try:
        run = lambda stamp: {r["table_name"] for r in J.live_audit(
            spark, {"prod": "live_test"}, str(tmp_path / f"catalog{stamp}"), str(tmp_path / "history"), DAY, dt.datetime(2027, 1, stamp)).collect()}
        spark.sql("CREATE TABLE live_test.sat_a (hash_id string) USING parquet")
        spark.sql("CREATE TABLE live_test.other (id int) USING parquet")
        assert run(1) == {"sat_a"}
        spark.sql("CREATE TABLE live_test.sat_b (hash_id string, v int) USING parquet")
        assert run(2) == {"sat_a", "sat_b"}
    finally:
        spark.sql("DROP DATABASE live_test CASCADE")


def test_live_snapshots_show_drift_and_undescribed_tables(spark, tmp_path):
    for env, columns in (("uat", "id bigint, name string, `odd ``name` date"), ("prod", "id int, flag boolean, name string")):
        spark.sql(f"CREATE DATABASE drift_{env} LOCATION '{tmp_path / env}'")
        spark.sql(f"CREATE TABLE drift_{env}.t ({columns}) USING parquet TBLPROPERTIES ('vaultcheck.primary_key'='id')")
    spark.sql("CREATE TABLE drift_prod.amounts (a decimal(10,2), b array<int>) USING parquet")
    try:
        both = snapshot_from_spark_catalog(spark, {"uat": "drift_uat", "prod": "drift_prod"})
        assert [tuple(r) for r in D.column_drift(both).collect()] == [("t", ["odd `name"], ["flag"])]
        assert [tuple(r) for r in D.table_drift(both).collect()] == [("amounts", "No", "Yes")]
        assert {r["data_type"] for r in both.columns.where("table_name = 'amounts'").collect()} >= {"NUMERIC"}
        # Small batches give the same catalog as one large one.
        described = describe_databases(spark, {"prod": "drift_prod"}, str(tmp_path / "described"), batch_size=1)
        assert described.where("error is null").count() == 2
        assert snapshot_of_descriptions(described).columns.count() == 5
    finally:
        for env in ("uat", "prod"):
            spark.sql(f"DROP DATABASE drift_{env} CASCADE")
