"""Duplicate groups, with NULL keys and map columns."""

from vaultcheck.operators import uniqueness as U


def test_duplicate_groups_with_null_keys(spark):
    rows = [(None, "a", 1), (None, "a", 1), (None, "b", 2), ("k1", "x", 1), ("k1", "x", 1),
            ("k2", "y", 1), ("k3", None, None), ("k3", None, None), ("k3", "z", None)]
    df = spark.createDataFrame(rows, "k string, v string, n int")
    found = {r.k: (r.row_cnt, r.distinct_row_cnt) for r in U.duplicate_groups(df, "k").collect()}
    assert found == {None: (3, 2), "k1": (2, 1), "k3": (3, 2)}
    assert U.hash_duplicates(df, "k").first()[0] == 3


def test_map_columns_group_and_compare_by_content(spark):
    from vaultcheck.operators import reconcile as R
    # the same map built in two key orders is one value
    df = spark.createDataFrame([("k", {"a": 1, "b": 2}), ("k", {"b": 2, "a": 1}), ("k", {"a": 3})],
                               "k string, m map<string,int>")
    got = [(r.row_cnt, r.distinct_row_cnt) for r in U.duplicate_groups(df, "k").collect()]
    assert got == [(3, 2)]
    other = spark.createDataFrame([("k", {"b": 2, "a": 1})], "k string, m map<string,int>")
    one = spark.createDataFrame([("k", {"a": 1, "b": 2})], "k string, m map<string,int>")
    assert R.recon_rows_keyed(one, other, "k").count() == 0
    assert R.recon_summary(df, other).first().rows_diff_values_cnt == 2
