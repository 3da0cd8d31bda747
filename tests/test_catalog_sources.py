"""Catalog snapshots built from DataFrame schemas and from a Spark catalog."""

from vaultcheck.operators import drift as D
from vaultcheck.sources.catalog import snapshot_from_frames, union_snapshots
from vaultcheck.sources.live import snapshot_from_spark_catalog


def test_snapshot_from_frames_feeds_the_drift_checks(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, name string")
    b = spark.createDataFrame([(1, "x", True)], "id int, name string, flag boolean")
    uat = snapshot_from_frames(spark, "uat", {"t": a, "only_uat": a}, {"t": ["id"]})
    prod = snapshot_from_frames(spark, "prod", {"t": b}, {"t": ["id", "name"]},
                                views={"v": "SELECT 1"})
    both = union_snapshots(uat, prod)
    assert [tuple(r) for r in D.column_type_drift(both).collect()] == [("t", "id", "bigint", "int")]
    assert [tuple(r) for r in D.column_drift(both).collect()] == [("t", [], ["flag"])]
    assert [tuple(r) for r in D.key_drift(both).collect()] == [("t", ["id"], ["id", "name"])]
    assert [tuple(r) for r in D.table_drift(both).collect()] == [("only_uat", "Yes", "No")]
    assert [tuple(r) for r in D.view_presence(both).collect()] == [("v", "No", "Yes")]


def test_snapshot_from_spark_catalog(spark, tmp_path):
    db = "vaultcheck_catalog_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path / db}'")
    spark.sql(f"CREATE TABLE {db}.sat_x (h string, owner string, load_dt timestamp_ntz, v int) "
              "USING parquet TBLPROPERTIES ('vaultcheck.primary_key'='h, owner, load_dt')")
    spark.sql(f"CREATE TABLE {db}.link_y (h string) USING parquet")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.v_x AS SELECT h FROM {db}.sat_x")
    spark.range(1).createOrReplaceTempView("temporary_view_is_ignored")
    snap = snapshot_from_spark_catalog(spark, {"prod": db})
    cols = {(r.table_name, r.column_name): r.ordinal_position for r in snap.columns.collect()}
    assert cols[("sat_x", "load_dt")] == 3 and ("link_y", "h") in cols
    pks = {r.table_name: r.pk_cols for r in D.primary_keys(snap).collect()}
    assert pks["sat_x"] == ["h", "owner", "load_dt"] and pks["link_y"] == []
    views = {r.table_name: r.view_definition for r in snap.views.collect()}
    assert list(views) == ["v_x"] and "FROM" in views["v_x"]
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_snapshot_from_information_schema_joins_constraints(spark):
    from vaultcheck.sources.catalog import snapshot_from_information_schema
    ident = "constraint_catalog string, constraint_schema string, constraint_name string, " \
            "table_catalog string, table_schema string, table_name string"
    cols = spark.createDataFrame(
        [("t", "h", 1), ("t", "owner", 2), ("t", "load_dt", 3)],
        "table_name string, column_name string, ordinal_position bigint")
    usage = spark.createDataFrame(
        [("p", "rv", "t.pk", "p", "rv", "t", "h", 1), ("p", "rv", "t.pk", "p", "rv", "t", "load_dt", 2),
         ("p", "rv", "t.fk", "p", "rv", "t", "h", 1)],
        ident + ", column_name string, ordinal_position bigint")
    constraints = spark.createDataFrame(
        [("p", "rv", "t.pk", "p", "rv", "t", "PRIMARY KEY"),
         ("p", "rv", "t.fk", "p", "rv", "t", "FOREIGN KEY")], ident + ", constraint_type string")
    views = spark.createDataFrame([], "table_name string, view_definition string")
    snap = snapshot_from_information_schema(cols, usage, constraints, views, env="prod")
    details = D.table_details(snap).collect()
    assert [(r.env, r.table_name, r.primary_keys) for r in details] == [
        ("prod", "t", ["h", "load_dt"])]


def test_zoned_stamp_shows_local_wall_time(spark):
    import datetime as dt
    from vaultcheck.functions.time import ntz, zoned_stamp
    got = spark.range(1).select(zoned_stamp(ntz(dt.datetime(2027, 1, 1, 12)))).first()[0]
    assert got == "2027-01-01 05:00:00"
