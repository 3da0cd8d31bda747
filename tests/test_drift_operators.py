"""Catalog drift operators on small hand-built catalogs."""

import json

from vaultcheck.functions.columns import gender_label, strip_outer_whitespace
from vaultcheck.operators import drift as D
from vaultcheck.sources.catalog import CatalogSnapshot
from vaultcheck.sources.history import report_export, report_read

COLS = "env string, table_name string, column_name string, ordinal_position bigint, data_type string"
KEYS = ("env string, constraint_name string, constraint_type string, table_name string, "
        "column_name string, ordinal_position bigint")
VIEWS = "env string, table_name string, view_definition string"


def _snapshot(spark, cols, keys=(), views=()):
    return CatalogSnapshot(spark.createDataFrame(list(cols), COLS),
                           spark.createDataFrame(list(keys), KEYS),
                           spark.createDataFrame(list(views), VIEWS))


def _catalog(spark):
    cols = [
        ("uat", "t1", "id", 1, "INT64"), ("uat", "t1", "Name", 2, "STRING"),
        ("uat", "t1", "extra", 3, "STRING"),
        ("prod", "t1", "id", 1, "STRING"), ("prod", "t1", "name", 2, "STRING"),
        ("uat", "only_uat", "x", 1, "INT64"), ("prod", "Only_uat", "x", 1, "INT64"),
        ("uat", "t2", "a", 1, "INT64"), ("uat", "t2", "b", 2, "INT64"),
        ("prod", "t2", "b", 1, "INT64"), ("prod", "t2", "a", 2, "INT64"),
    ]
    keys = [
        ("uat", "t2_pk", "PRIMARY KEY", "t2", "a", 1), ("uat", "t2_pk", "PRIMARY KEY", "t2", "b", 2),
        ("prod", "t2_pk", "PRIMARY KEY", "t2", "b", 1), ("prod", "t2_pk", "PRIMARY KEY", "t2", "a", 2),
        ("prod", "t1_pk", "PRIMARY KEY", "t1", "id", 1),
        ("prod", "t1_fk", "FOREIGN KEY", "t1", "id", 1),
        ("prod", "t1_pk", "PRIMARY KEY", "t1", "ghost", 2),
    ]
    return _snapshot(spark, cols, keys)


def test_table_drift_is_case_sensitive(spark):
    got = {r.table_name: (r.present_in_uat, r.present_in_prod)
           for r in D.table_drift(_catalog(spark)).collect()}
    assert got == {"only_uat": ("Yes", "No"), "Only_uat": ("No", "Yes")}


def test_column_and_key_drift(spark):
    snap = _catalog(spark)
    cols = {r.table_name: (r.cols_only_in_uat, r.cols_only_in_prod)
            for r in D.column_drift(snap).collect()}
    assert cols == {"t1": (["Name", "extra"], ["name"])}
    keys = {r.table_name: (r.uat_primary_keys, r.prod_primary_keys)
            for r in D.key_drift(snap).collect()}
    # t2 has the same key columns in another order: no drift
    assert keys == {"t1": ([], ["ghost", "id"])}
    types = [tuple(r) for r in D.column_type_drift(snap).collect()]
    assert types == [("t1", "id", "INT64", "STRING")]


def test_table_details_and_key_order(spark):
    snap = _catalog(spark)
    details = {(r.env, r.table_name): (r.primary_keys, r.columns)
               for r in D.table_details(snap).collect()}
    # a key column missing from the columns is left out; a column in two constraints is listed once
    assert details[("prod", "t1")] == (["id"], ["id", "name"])
    assert details[("prod", "t2")] == (["b", "a"], ["b", "a"])
    assert details[("uat", "only_uat")] == ([], ["x"])
    pks = {(r.env, r.table_name): r.pk_cols for r in D.primary_keys(snap).collect()}
    assert pks[("prod", "t2")] == ["b", "a"] and pks[("uat", "t1")] == []


def test_view_definitions_strip_unicode_outer_whitespace_only(spark):
    views = [
        ("uat", "v_same", "\t\n SELECT 1   \n"), ("prod", "v_same", "SELECT 1"),
        ("uat", "v_inner", "SELECT  1"), ("prod", "v_inner", "SELECT 1"),
        ("uat", "v_case", "select 1"), ("prod", "v_case", "SELECT 1"),
        ("uat", "v_uat", "SELECT 2"), ("prod", "v_prod", " SELECT 3\n"),
    ]
    snap = _snapshot(spark, [], [], views)
    got = {r.view_name: (r.status, r.uat_definition, r.prod_definition)
           for r in D.view_definition_drift(snap).collect()}
    assert got == {
        "v_inner": ("changed", "SELECT  1", "SELECT 1"),
        "v_case": ("changed", "select 1", "SELECT 1"),
        "v_uat": ("missing_in_prod", "SELECT 2", None),
        "v_prod": ("missing_in_uat", None, "SELECT 3"),
    }
    presence = {r.view_name: (r.present_in_uat, r.present_in_prod)
                for r in D.view_presence(snap).collect()}
    assert presence == {"v_uat": ("Yes", "No"), "v_prod": ("No", "Yes")}


def test_strip_and_recode_edges(spark):
    df = spark.createDataFrame([(" x y　",), (None,), ("   ",)], "s string")
    assert [r[0] for r in df.select(strip_outer_whitespace("s")).collect()] == ["x y", None, ""]
    codes = spark.createDataFrame([("F",), ("M",), ("UNK",), ("f",), (" F",), ("X",), (None,)],
                                  "g string")
    assert [r[0] for r in codes.select(gender_label("g")).collect()] == [
        "Female", "Male", "Unknown", "None", "None", "None", "None"]


def test_report_round_trip_writes_lists_as_json(spark, tmp_path):
    snap = _catalog(spark)
    path = str(tmp_path / "report")
    report_export(D.schema_drift(snap), path)
    report_export(D.schema_drift(snap), path)  # overwrite, not append
    back = report_read(spark, path).collect()
    assert len(back) == 1
    assert json.loads(back[0].cols_only_in_uat) == ["Name", "extra"]
    assert json.loads(back[0].prod_primary_keys) == ["ghost", "id"]


def test_report_read_back_restores_lists_and_handles_empty_reports(spark, tmp_path):
    snap = _catalog(spark)
    drift = D.schema_drift(snap)
    report_export(drift, str(tmp_path / "r"))
    back = report_read(spark, str(tmp_path / "r"), drift.schema).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in drift.collect()]
    empty = drift.filter("false")
    report_export(empty, str(tmp_path / "e"))
    assert report_read(spark, str(tmp_path / "e"), drift.schema).count() == 0


def test_report_round_trip_keeps_awkward_text(spark, tmp_path):
    # made-up texts: quotes, commas, backslashes, inner newlines and edge blanks
    texts = ['SELECT "a", b\nFROM t', ' padded ', 'back\\slash "q"', "", None, "x,\ny\n"]
    df = spark.createDataFrame([(i, t, [t or "n"]) for i, t in enumerate(texts)],
                               "i int, t string, l array<string>")
    report_export(df, str(tmp_path / "r"))
    back = sorted(tuple(r) for r in report_read(spark, str(tmp_path / "r"), df.schema).collect())
    assert back == sorted(tuple(r) for r in df.collect())
