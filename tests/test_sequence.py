"""The skew-splitting version sequence against a plain per-entity window."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from vaultcheck.operators import temporal as T
from vaultcheck.operators.sequence import version_sequence

SCHEMA = ("h_person_sid string, record_owner string, effective_start_dt timestamp_ntz, "
          "load_dt timestamp_ntz, effective_end_dt timestamp_ntz")
BASE = dt.datetime(2024, 1, 1)


def _history(seed: int, rows: int = 400):
    """Random versions: one hot entity, NULL entities and times, repeated rows."""
    rnd = random.Random(seed)

    def t():
        return None if rnd.random() < 0.05 else BASE + dt.timedelta(hours=rnd.randint(0, 200))

    out = []
    for _ in range(rows):
        hot = rnd.random() < 0.4
        sid = "hot" if hot else rnd.choice(["a", "b", "c", None])
        owner = "CDB" if hot else rnd.choice(["CDB", "OSHV", None])
        out.append((sid, owner, t(), t(), t()))
    out += rnd.sample(out, 40)  # reloaded copies
    rnd.shuffle(out)
    return out


def _brute(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    seq = T.with_previous_end(df, ["h_person_sid", "record_owner"])
    s, p = F.col("effective_start_dt"), F.col("prev_end")
    return seq.agg(F.count_if(s > p).alias("gaps"), F.count_if(s < p).alias("overlaps")).first()


def test_counts_equal_brute_force_window(spark):
    for seed in range(4):
        rows = _history(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        got = T.sequence_counts(df, ["h_person_sid", "record_owner"]).first()
        want = _brute(spark, rows)
        assert (got.gap_btw_start_and_prevend, got.overlapping_versions) == tuple(want), seed


def test_hot_entity_is_split_and_carried_across_partitions(spark):
    rows = [("hot", "CDB", BASE + dt.timedelta(hours=2 * i), BASE + dt.timedelta(hours=2 * i),
             BASE + dt.timedelta(hours=2 * i + 1)) for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    seq = version_sequence(df, ["h_person_sid", "record_owner"], "effective_start_dt", "load_dt",
                           "effective_end_dt", partitions=16)
    # every version but the first starts one hour after the previous end
    got = seq.filter(F.col("prev_end").isNotNull()).count()
    assert got == 299
    gaps = seq.filter(F.col("effective_start_dt") > F.col("prev_end")).count()
    assert gaps == 299


def test_gap_rows_repeat_for_inverted_copies(spark):
    # made-up history: an inverted version loaded three times
    inv = ("x", "CDB", BASE + dt.timedelta(hours=5), BASE, BASE + dt.timedelta(hours=1))
    first = ("x", "CDB", BASE, BASE, BASE + dt.timedelta(hours=2))
    df = spark.createDataFrame([first, inv, inv, inv], SCHEMA)
    rows = T.interval_gap_rows(df, ["h_person_sid", "record_owner"]).collect()
    # first copy follows the version ending at +2h; the two other copies follow a twin
    assert sorted(r.prev_end for r in rows) == [BASE + dt.timedelta(hours=1)] * 2 + \
        [BASE + dt.timedelta(hours=2)]
    assert all(r.gap_us > 0 for r in rows)


def test_an_entity_with_a_third_of_the_rows_spreads_over_partitions(spark):
    from vaultcheck.operators.sequence import ranged_tuples
    rows = [("hot" if i % 3 == 0 else f"e{i}", "CDB", BASE + dt.timedelta(minutes=i), BASE,
             None) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    key = ["h_person_sid", "record_owner", "effective_start_dt", "load_dt", "effective_end_dt"]
    ranged = ranged_tuples(df, key, partitions=8)
    spread = ranged.filter("h_person_sid = 'hot'").groupBy("_pid").count().collect()
    assert len(spread) >= 3
    # no partition holds much more than its share of the tuples
    sizes = [r["count"] for r in ranged.groupBy("_pid").count().collect()]
    assert max(sizes) <= 2 * len(rows) / 8


def test_split_and_single_window_sequences_agree(spark):
    for seed in (5, 6):
        df = spark.createDataFrame(_history(seed), SCHEMA)
        a = T.sequence_counts(df, ["h_person_sid", "record_owner"]).first()
        b = T.sequence_counts(df, ["h_person_sid", "record_owner"], split=False).first()
        assert tuple(a) == tuple(b)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_crowded_entities_are_sequenced_by_ranges(spark):
    even = [(f"e{i % 500}", "CDB", BASE + dt.timedelta(hours=i), BASE,
             BASE + dt.timedelta(hours=i + 1)) for i in range(2000)]
    hot = [("hot", None, BASE + dt.timedelta(hours=i), BASE, None) for i in range(1000)]
    for rows, by_ranges in ((even, False), (even + hot, True)):
        df = spark.createDataFrame(rows, SCHEMA)
        summary = T.temporal_summary(df, ["h_person_sid", "record_owner"], BASE)
        assert ("_pid" in _plan(summary)) == by_ranges
        assert summary.first().gap_btw_start_and_prevend == 1500


def test_sequences_of_crowded_and_other_entities_equal_one_window(spark):
    rnd = random.Random(7)
    rows = _history(7) + [(f"e{rnd.randint(0, 300)}", rnd.choice(["CDB", None]),
                           *rnd.choice(_history(8))[2:]) for _ in range(1500)]
    for some in (rows, rows + rows[:900], []):
        df = spark.createDataFrame(some, SCHEMA)
        got = T.sequence_counts(df, ["h_person_sid", "record_owner"]).first()
        assert tuple(got) == tuple(_brute(spark, some))


def test_gap_rows_of_even_entities_move_once(spark):
    rows = [(f"e{i % 500}", "CDB", BASE + dt.timedelta(hours=i), BASE,
             BASE + dt.timedelta(hours=i + 1)) for i in range(2000)]
    gaps = T.interval_gap_rows(spark.createDataFrame(rows, SCHEMA),
                               ["h_person_sid", "record_owner"])
    assert _plan(gaps).count("Exchange ") == 1
    assert gaps.count() == 1500


def test_gap_and_overlap_rows_equal_one_window(spark):
    entity = ["h_person_sid", "record_owner"]
    others = [(f"e{i % 90}", None if i % 7 else "CDB", *version[2:])
              for i, version in enumerate(_history(9, rows=1500))]
    for some in (others, _history(10) + others + others[:200]):
        df = spark.createDataFrame(some, SCHEMA)
        window = T.with_previous_end(df, entity)
        s, p = F.col("effective_start_dt"), F.col("prev_end")
        for found, beyond in ((T.interval_gap_rows, s > p), (T.interval_overlap_rows, s < p)):
            got = found(df, entity).select(*window.columns)
            assert Counter(got.collect()) == Counter(window.filter(beyond).collect())
