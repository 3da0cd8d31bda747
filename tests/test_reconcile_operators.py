"""Reconciliation operators on small hand-built and generated rows."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaultcheck.operators import reconcile as R

SCHEMA = "id bigint, name string, born date"
D = dt.date(2000, 1, 1)


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _status(df):
    return {r.id: (r.status, r.changed_columns, r.source_n, r.target_n) for r in df.collect()}


def test_keyed_statuses_with_null_keys_and_duplicates(spark):
    src = _frame(spark, [(1, "a", D), (2, "b", D), (3, "c", D), (None, "n", D), (5, "e", D),
                         (5, "e", D), (6, None, None)])
    tgt = _frame(spark, [(1, "a", D), (2, "B", D), (4, "d", D), (None, "n", None), (5, "e", D),
                         (6, None, None)])
    got = _status(R.recon_rows_keyed(src, tgt, "id"))
    assert got == {
        2: ("changed", ["name"], 1, 1),
        3: ("missing", None, 1, 0),
        4: ("extra", None, 0, 1),
        None: ("changed", ["born"], 1, 1),
        5: ("duplicate", None, 2, 1),
    }


def test_swapping_sides_swaps_missing_and_extra(spark):
    src = _frame(spark, [(1, "a", D), (3, "c", D)])
    tgt = _frame(spark, [(1, "a", D), (4, "d", D)])
    fwd = _status(R.recon_rows_keyed(src, tgt, "id"))
    back = _status(R.recon_rows_keyed(tgt, src, "id"))
    assert fwd[3][0] == back[3][0].replace("extra", "missing") == "missing"
    assert fwd[4][0] == "extra" and back[4][0] == "missing"


def test_completion_pct_edges(spark):
    empty = _frame(spark, [])
    one = _frame(spark, [(1, "a", D)])
    assert R.recon_counts(one, empty).first().completion_pct == 0.0
    assert R.recon_counts(empty, one).first().completion_pct is None
    assert R.recon_counts(empty, empty).first().completion_pct == 0.0
    assert R.recon_counts(one, one.union(one)).first().completion_pct == 200.0


def test_types_report_both_sides_and_widen_for_comparison(spark):
    src = spark.createDataFrame([(1, "5")], "id int, code string")
    tgt = spark.createDataFrame([(1, 5, True)], "id bigint, code bigint, flag boolean")
    mism = {r.column_name: (r.source_type, r.target_type)
            for r in R.recon_types(src, tgt).collect()}
    assert mism == {"id": ("int", "bigint"), "code": ("string", "bigint"),
                    "flag": (None, "boolean")}
    # ints compare as bigint, the string-vs-number column as text: equal values match
    summary = R.recon_summary(src, tgt).first()
    assert summary.rows_diff_values_cnt == 0 and summary.mismatched_col_cnt == 3


def test_weighted_side_counts_as_repeated_rows(spark):
    src = _frame(spark, [(1, "a", D)] * 3)
    tgt = spark.createDataFrame([(1, "a", D, 2)], SCHEMA + ", w bigint")
    got = R.recon_rows_multiset(src, tgt, target_weight="w").collect()
    assert [(r.source_n, r.target_n) for r in got] == [(3, 2)]


def test_positional_matches_row_by_row_definition(spark):
    src = _frame(spark, [(1, "a", D), (2, "b", D), (2, "b", D), (3, None, D), (None, "z", D)])
    tgt = _frame(spark, [(None, "z", D), (1, "a", D), (2, "b", D), (3, None, D), (3, None, D),
                         (9, "q", D)])
    got = sorted((r.row_position, r.id) for r in R.recon_rows_positional(src, tgt).collect())
    # sorted source: None, 1, 2, 2, 3 ; sorted target: None, 1, 2, 3, 3, 9
    # only position 4 differs (2 against 3); the surplus target row does not count
    assert got == [(4, 2)]


def test_positional_long_runs_are_chunked(spark):
    from vaultcheck.operators.position import expand_positions
    iv = spark.createDataFrame([(1, 10), (20, 20)], "a bigint, b bigint")
    out = sorted(r.p for r in expand_positions(iv, "a", "b", "p", chunk=3).collect())
    assert out == list(range(1, 11)) + [20]


rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "é", " a"])),
                          st.one_of(st.none(), st.just(D))), max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(src=rows, tgt=rows)
def test_multiset_and_summary_laws(spark, src, tgt):
    s, t = _frame(spark, src), _frame(spark, tgt)
    diff = {tuple(r[:3]): (r.source_n, r.target_n) for r in R.recon_rows_multiset(s, t).collect()}
    cs, ct = Counter(src), Counter(tgt)
    want = {k: (cs[k], ct[k]) for k in set(cs) | set(ct) if cs[k] != ct[k]}
    assert diff == want
    summ = R.recon_summary(s, t.repartition(3)).first()
    assert summ.source_cnt == len(src) and summ.target_cnt == len(tgt)
    assert summ.diff_cnt == summ.rows_diff_values_cnt - summ.target_only_cnt
    status = {r.status: r.key_cnt for r in R.recon_key_status_counts(s, t, "id").collect()}
    keys = {r[0] for r in src} | {r[0] for r in tgt}
    assert sum(status.values()) == len(keys)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(src=rows)
def test_a_table_reconciles_with_itself(spark, src):
    s = _frame(spark, src)
    summ = R.recon_summary(s, s.orderBy(F.rand(1))).first()
    assert (summ.diff_cnt, summ.rows_diff_values_cnt, summ.target_only_cnt) == (0, 0, 0)
    assert summ.completion_pct == (100.0 if src else 0.0)
    assert R.recon_rows_positional(s, s).count() == 0


def test_value_runs_restart_per_group_across_partitions(spark):
    import random
    from vaultcheck.operators.position import value_runs
    rnd = random.Random(3)
    rows = [(rnd.choice([0, 1]), rnd.choice([None, 1, 2, 3, 4, 5, 6, 7])) for _ in range(300)]
    rows += [(0, 4)] * 200  # a hot value
    df = spark.createDataFrame(rows, "g int, v int")
    got = {(r.g, r.v): (r.first_pos, r.last_pos)
           for r in value_runs(df, ["v"], partitions=7, group=["g"]).collect()}
    want = {}
    for g in (0, 1):
        ordered = sorted((v for gg, v in rows if gg == g), key=lambda x: (x is not None, x or 0))
        for pos, v in enumerate(ordered, start=1):
            lo, _ = want.get((g, v), (pos, pos))
            want[(g, v)] = (lo, pos)
    assert got == want


def test_value_runs_number_two_results_side_by_side(spark):
    from vaultcheck.operators.position import value_runs
    df = spark.createDataFrame([(0, None), (0, 1), (0, 1), (1, 1), (1, 2), (0, 3)], "side int, v int")
    counts = {f"{name}_": F.count_if(F.col("side") == i) for i, name in enumerate("ab")}
    got = {r.v: (r.a_first_pos, r.a_last_pos, r.b_first_pos, r.b_last_pos)
           for r in value_runs(df, ["v"], partitions=3, counts=counts).collect()}
    # a result without the value has an empty run, which ends before it starts
    assert got == {None: (1, 1, 1, 0), 1: (2, 3, 1, 1), 2: (4, 3, 2, 2), 3: (4, 4, 3, 2)}


def test_positional_comparison_does_not_join_the_sides(spark):
    src = _frame(spark, [(1, "a", D), (1, "a", D), (None, None, None)])
    plan = R.recon_rows_positional(src, src)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("Join") == 1  # the offsets of partitions


def test_positional_comparison_spreads_rows_only_for_frequent_values(spark):
    import random
    rnd = random.Random(11)

    def side(n):
        return [(rnd.choice([None, *range(400)]), rnd.choice([None, "a", "b", "é"]), rnd.choice([None, D]))
                for _ in range(n)]

    src, tgt = side(1500), side(1400)
    for frequent in ([], [(7, "a", D)] * 2000):
        s, t = src + frequent, tgt + frequent[:900]
        out = R.recon_rows_positional(_frame(spark, s), _frame(spark, t))
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert ("REPARTITION_BY_COL" in plan) == bool(frequent)
        got = sorted((r.row_position, r.id, r.name, r.born) for r in out.collect())
        s, t = sorted(s, key=_sort_key), sorted(t, key=_sort_key)
        assert got == [(p + 1, *row) for p, row in enumerate(s) if p >= len(t) or t[p] != row]


def test_value_runs_are_the_same_with_rows_counted_in_place(spark):
    from vaultcheck.operators.position import value_runs
    values = [None, "", "a", "é", " a", "a"]
    df = spark.createDataFrame([(i // 150, values[i % 6], i % 5) for i in range(300)],
                               "g int, v string, w int")
    first, second = ([tuple(map(str, r)) for r in value_runs(df, ["v", "w"], 7, ["g"], even=even)
                      .orderBy("g", "first_pos").collect()] for even in (False, True))
    assert first == second and len(first) == 2 * 5 * 5
    assert [int(r[-2]) for r in first[1:]] == [int(r[-1]) % 150 + 1 for r in first[:-1]]


def test_positional_comparison_takes_both_zeros_as_one(spark):
    src = spark.createDataFrame([(-0.0,), (0.0,), *((float(i),) for i in range(1, 400))], "v double")
    tgt = spark.createDataFrame([(0.0,)], "v double")
    got = R.recon_rows_positional(src, tgt).orderBy("row_position").limit(2).collect()
    assert [(r.row_position, str(r.v)) for r in got] == [(2, "0.0"), (3, "1.0")]


def test_summary_by_tag_reports_empty_tags(spark):
    src = spark.createDataFrame([("a", 1), ("a", 2)], "g string, v int")
    tgt = spark.createDataFrame([("a", 1)], "g string, v int")
    got = {r.g: (r.source_cnt, r.target_cnt, r.rows_diff_values_cnt, r.completion_pct)
           for r in R.recon_summary_by(src, tgt, "g", ["a", "b"]).collect()}
    assert got == {"a": (2, 1, 1, 50.0), "b": (0, 0, 0, 0.0)}


def _sort_key(row):
    # NULLs first, then values; strings by code point, as the comparison defines it
    return tuple((v is not None, v if v is not None else 0 if i != 1 else "")
                 for i, v in enumerate(row))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(src=rows, tgt=rows)
def test_positional_equals_brute_force(spark, src, tgt):
    got = sorted((r.row_position, r.id, r.name, r.born)
                 for r in R.recon_rows_positional(_frame(spark, src), _frame(spark, tgt)).collect())
    s, t = sorted(src, key=_sort_key), sorted(tgt, key=_sort_key)
    want = sorted((p + 1, *row) for p, row in enumerate(s) if p >= len(t) or t[p] != row)
    assert got == want


def test_summary_can_count_differences_by_position(spark):
    src = _frame(spark, [(1, "a", D), (2, "b", D), (3, "c", D)])
    tgt = _frame(spark, [(2, "b", D), (3, "c", D)])
    multiset = R.recon_summary(src, tgt).first()
    positional = R.recon_summary(src, tgt, order_by=["id"]).first()
    assert multiset.rows_diff_values_cnt == 1
    # one lost row shifts every later position, as the original report counted it
    assert positional.rows_diff_values_cnt == 3 and positional.target_only_cnt == 0
    assert positional.source_cnt == 3 and positional.target_cnt == 2
