"""Vault joins on small hand-built satellites."""

import datetime as dt

from vaultcheck.operators import vault as V

END = dt.datetime(2024, 1, 1)


def test_optional_satellite_filters_before_or_after_the_join(spark):
    parent = spark.createDataFrame([("p1", "CDB"), ("p2", "CDB"), ("p3", "CDB")],
                                   "h_person_sid string, record_owner string")
    sat = spark.createDataFrame(
        [("p1", "CDB", None, "open"), ("p2", "CDB", END, "closed"), ("p3", "OSHV", None, "other")],
        "h_person_sid string, record_owner string, effective_end_dt timestamp_ntz, v string")
    before = {(r.h_person_sid, r.v) for r in
              V.optional_satellite(parent, sat, "h_person_sid").collect()}
    after = {(r.h_person_sid, r.v) for r in
             V.optional_satellite(parent, sat, "h_person_sid", filter_after=True).collect()}
    # p2's only address is closed; p3's belongs to another owner
    assert before == {("p1", "open"), ("p2", None), ("p3", None)}
    assert after == {("p1", "open"), ("p3", None)}


def test_owner_join_can_skip_the_owner(spark):
    a = spark.createDataFrame([("h", "CDB")], "h string, record_owner string")
    b = spark.createDataFrame([("h", "OSHV", 1)], "h string, record_owner string, x int")
    assert V.owner_join(a, b, "h").count() == 0
    assert V.owner_join(a, b.drop("record_owner"), "h", match_owner=False).count() == 1


def test_misowned_rows(spark):
    rows = spark.createDataFrame([("h1", "DEHS"), ("h1", "DEHS"), ("h1", "CDB"), ("h2", "X")],
                                 "h_person_sid string, record_owner string")
    holders = spark.createDataFrame([("h1", "CDB"), ("h1", "OSHV")],
                                    "h_person_sid string, record_owner string")
    got = [tuple(r) for r in V.misowned_rows(rows, holders, "h_person_sid", "t").collect()]
    # h2 is held by nobody, so its owner cannot be judged
    assert got == [("t", "h1", "DEHS", ["CDB", "OSHV"], 2)]


def test_vault_walk_steps(spark):
    link = spark.createDataFrame([("p1", "c1", "CDB"), ("p2", "c2", "CDB"), ("p3", "c3", "CDB")],
                                 "h_person_sid string, h_case_sid string, record_owner string")
    person = spark.createDataFrame(
        [("p1", "CDB", None, 1), ("p2", "CDB", None, 2), ("p3", "CDB", END, 3)],
        "h_person_sid string, record_owner string, effective_end_dt timestamp_ntz, pid int")
    case = spark.createDataFrame([("c1", "CDB", END, 10), ("c2", "OSHV", None, 20)],
                                 "h_case_sid string, record_owner string, "
                                 "effective_end_dt timestamp_ntz, cid int")
    walked = V.vault_walk(link, [V.Step(person, "h_person_sid"),
                                 V.Step(case, "h_case_sid", how="left")])
    assert sorted((r.pid, r.cid) for r in walked.collect()) == [(1, None), (2, None)]
    after = V.vault_walk(link, [V.Step(person, "h_person_sid"),
                                V.Step(case, "h_case_sid", how="left", filter_after=True)])
    # p1's only case is closed: filtering after the join drops it
    assert sorted((r.pid, r.cid) for r in after.collect()) == [(2, None)]


def test_date_window_keeps_rows_with_every_date_inside(spark):
    from vaultcheck.functions.time import date_window
    df = spark.createDataFrame([(dt.datetime(2026, 12, 5), dt.datetime(2026, 12, 6)),
                                (dt.datetime(2026, 12, 5), dt.datetime(2026, 10, 1)),
                                (None, dt.datetime(2026, 12, 6))], "a timestamp_ntz, b timestamp_ntz")
    assert date_window(df, ["a", "b"], dt.date(2026, 12, 31)).count() == 1
    assert date_window(df, "a", dt.date(2026, 12, 31), enabled=False).count() == 2
