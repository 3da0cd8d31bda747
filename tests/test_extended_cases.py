"""Vaccination, facility-visit and lab cases: small rows with answers worked out by hand.

All persons, shots and labs are made up for these tests.
"""

import datetime as dt

import pytest

from vaultcheck.operators import reconcile as R
from vaultcheck.plans import extended_cases as X
from vaultcheck.sources.warehouse import Warehouse

from . import extended_fixture

DAY = dt.date(2024, 3, 1)
CLOSED = dt.datetime(2024, 6, 1)
OWNED = "record_owner string, effective_end_dt timestamp_ntz"


def small_warehouse(spark, folder, tables) -> Warehouse:
    for name, (columns, rows) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{name}.parquet")
    return Warehouse(spark, str(folder), schemas={})


def counted(df, weight=None):
    """Each row's values with how often the row stands for them."""
    out = {}
    for row in df.collect():
        values = tuple(row[c] for c in df.columns if c != weight)
        out[values] = out.get(values, 0) + (row[weight] if weight else 1)
    return out


@pytest.fixture(scope="module")
def warehouse(spark, odd_dir, tmp_path_factory):
    return extended_fixture.build(spark, odd_dir, tmp_path_factory.mktemp("extended"))


@pytest.mark.parametrize("case", X.EXTENDED_CASES, ids=lambda c: c.name)
def test_case_shows_planted_faults(spark, warehouse, case):
    s, t = case.build(Warehouse(spark, warehouse, schemas={}))
    assert R.recon_rows_multiset(s, t, None, case.source_weight, case.target_weight).count() > 0


def test_vaccine_code_counts_repeated_rows(spark, tmp_path):
    immunization = "Immunization Branch", None
    wh = small_warehouse(spark, tmp_path, {
        "src_patients_core": ("patient_id long", [(1,), (2,)]),
        "src_patient_vaccinations": ("patient_id long, vaccination_date date, vaccination_code_id long",
                                     [(1, DAY, 8), (1, DAY, 8), (2, DAY, 3), (9, DAY, 8)]),
        "sat_person_profile": (f"h_person_sid string, record_source_person_id long, record_source string, {OWNED}",
                               [("p1", 1, "ciis", *immunization), ("p1", 1, "ciis", *immunization),
                                ("p2", 2, "ciis", "Immunization Branch", CLOSED)]),
        "sat_vaccination": (f"h_vaccination_sid string, cvx_code long, vaccination_date date, {OWNED}",
                            [("v1", 8, DAY, *immunization), ("v2", 3, DAY, *immunization), ("v3", 8, DAY, "CDB", None)]),
        "link_person_vaccination": ("h_person_sid string, h_vaccination_sid string, record_owner string",
                                    [("p1", "v1", "Immunization Branch"), ("p1", "v2", "Immunization Branch"),
                                     ("p1", "v3", "Immunization Branch"), ("p2", "v1", "Immunization Branch")])})
    source, target = X.vaccine_code(wh)
    # Patient 9 is not in the core table. The vault repeats the person's row, so the shot counts twice.
    assert counted(source) == {(1, DAY): 2}
    assert counted(target, X.WEIGHT) == {(1, DAY): 2}


def test_lab_without_satellite_row_has_no_tests(spark, tmp_path):
    wh = small_warehouse(spark, tmp_path, {
        "src_person_condition": ("id long", [(1,), (2,)]),
        "src_person_condition_lab": ("person_condition_id long, lab_id long", [(1, 10), (2, 11)]),
        "src_lab": ("id long, collection_date date, provider_id long, person_id long", [(10, DAY, 5, 1), (11, DAY, None, 1)]),
        "src_provider": ("id long, first_name string", [(5, "Ann")]),
        "src_lab_test": ("id long, lab_id long, loinc_code string, test_status_id long", [(20, 10, "1-1", 0)]),
        "src_lab_test_result": ("lab_test_id long, test_result string", [(20, "neg")]),
        "src_lab_test_status": ("id long, description string, code string, name string, test_status string", [(0, "F", "F", "F", "F")]),
        "sat_person_condition": (f"h_person_condition_sid string, record_source_person_condition_id long, {OWNED}",
                                 [("c1", 1, "CDB", None), ("c2", 2, "CDB", None)]),
        "link_person_condition_lab": ("h_person_condition_sid string, h_lab_sid string, record_owner string",
                                      [("c1", "l1", "CDB"), ("c2", "l2", "CDB")]),
        "sat_lab": (f"h_lab_sid string, record_source_lab_id long, collection_date date, provider_first_name string, {OWNED}",
                    [("l1", 10, DAY, "Ann", "CDB", None)]),
        "link_lab_test": ("h_lab_sid string, h_labtest_sid string, record_owner string", [("l1", "t1", "CDB"), ("l2", "t1", "CDB")]),
        "sat_lab_test": (f"h_labtest_sid string, record_source_labtest_id long, loinc_code string, test_result string, test_status string, {OWNED}",
                         [("t1", 20, "1-1", "neg", "F", "CDB", None)])})
    _, target = X.lab_results(wh)
    assert counted(target, X.WEIGHT) == {(1, 10, DAY, "Ann", 20, "1-1", "neg", "F"): 1, (2, *[None] * 7): 1}
    source, _ = X.lab_results(wh)
    assert counted(source)[2, 11, DAY, None, None, None, None, None] == 1


# The vault sides as plain joins, filtered after or within them.
PLAIN_LAB_RESULTS = """
SELECT c.record_source_person_condition_id, l.record_source_lab_id, l.collection_date, l.provider_first_name,
       t.record_source_labtest_id, t.loinc_code, t.test_result, t.test_status
FROM sat_person_condition c
JOIN link_person_condition_lab cl ON c.h_person_condition_sid = cl.h_person_condition_sid AND c.record_owner = cl.record_owner
LEFT JOIN sat_lab l ON cl.h_lab_sid = l.h_lab_sid AND cl.record_owner = l.record_owner {lab_within}
LEFT JOIN link_lab_test lt ON l.h_lab_sid = lt.h_lab_sid AND l.record_owner = lt.record_owner
LEFT JOIN sat_lab_test t ON lt.h_labtest_sid = t.h_labtest_sid AND lt.record_owner = t.record_owner {test_within}
WHERE c.effective_end_dt IS NULL {after}"""
PLAIN_PERSON_LABS = """
SELECT p.record_source_person_id, p.birth_country, l.record_source_lab_id, l.collection_date, l.provider_first_name,
       t.loinc_code, t.test_result, t.test_status
FROM sat_person_profile p JOIN link_person_lab pl ON p.h_person_sid = pl.h_person_sid
LEFT JOIN sat_lab_specimen l ON pl.h_lab_sid = l.h_lab_sid {lab_within}
LEFT JOIN sat_lab_test t ON pl.h_labtest_sid = t.h_labtest_sid
WHERE p.effective_end_dt IS NULL AND p.record_source = 'epitrax' {after}"""


@pytest.mark.parametrize("filter_after", [True, False])
@pytest.mark.parametrize("build, plain, ends", [(X.lab_results, PLAIN_LAB_RESULTS, "lt"), (X.person_labs, PLAIN_PERSON_LABS, "l")],
                         ids=["lab_results", "person_labs"])
def test_counted_joins_equal_plain_joins(spark, warehouse, build, plain, ends, filter_after):
    wh = Warehouse(spark, warehouse, schemas={})
    within = {f"{name}_within": "" if filter_after else f"AND {alias}.effective_end_dt IS NULL" for name, alias in (("lab", "l"), ("test", "t"))}
    after = " ".join(f"AND {alias}.effective_end_dt IS NULL" for alias in ends) if filter_after else ""
    tables = ("sat_person_condition", "link_person_condition_lab", "sat_lab", "link_lab_test", "sat_lab_test", "sat_person_profile",
              "link_person_lab", "sat_lab_specimen")
    expected = counted(wh.sql(plain.format(after=after, **within), tables=tables))
    _, target = build(wh, filter_after)
    assert counted(target, X.WEIGHT) == expected and len(expected) > 50 and max(expected.values()) > 1


def test_person_labs_join_only_what_a_person_reaches(spark, warehouse):
    _, target = X.person_labs(Warehouse(spark, warehouse, schemas={}))
    plan = target._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") >= 3 and "Join Cross" not in plan
