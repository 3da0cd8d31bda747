"""Every fault check finds something in the bundled data, and cohort totals add up."""

import pytest

from vaultcheck.jobs import integrity as I
from vaultcheck.jobs import reconcile as R

from .oracle import duckdb_rows

COUNTS = [(I.hash_duplicates, "hash_id_duplications"), (I.key_duplicates, "pk_duplicates"),
          (I.interval_inverted, "start_after_or_equals_end"),
          (I.interval_tolerance, "start_after_end_plus_1h"),
          (I.interval_future_end, "end_in_future"), (I.interval_gaps, "gap_btw_start_and_prevend"),
          (I.interval_overlaps, "overlapping_versions")]
LISTS = [I.hash_duplicate_values, I.key_duplicate_groups, I.multiple_current_versions,
         I.interval_gap_rows, I.interval_overlap_rows, I.interval_fault_rows,
         I.hub_key_consistency, I.misowned_rows, I.unlinked_entities,
         R.recon_rows_keyed, R.recon_rows_multiset, R.case_addresses, R.case_conditions_large]


@pytest.mark.parametrize("job,col", COUNTS, ids=lambda x: getattr(x, "__name__", x))
def test_counts_find_faults(spark, sf001, job, col):
    assert job(spark, sf001).first()[col] > 0


@pytest.mark.parametrize("job", LISTS, ids=lambda f: f.__name__)
def test_lists_find_faults(spark, sf001, job):
    assert job(spark, sf001).count() > 0


def test_cohorts_cover_every_case_combination(spark, sf001):
    rows = R.condition_cohort_recon(spark, sf001).collect()
    (total,), = duckdb_rows(sf001, """
        SELECT count(*) FROM src_person p JOIN src_person_condition pc ON pc.person_id = p.id
        JOIN src_condition c ON c.id = pc.condition_id""")[1]
    assert sum(r.source_cnt for r in rows) == total
    for r in rows:
        assert r.source_cnt - r.target_cnt == r.source_only_cnt - r.target_only_cnt


def test_tolerance_counts_and_boundary_rows_cover_closed_rows(spark, odd_dir):
    got = I.interval_tolerance(spark, odd_dir).first()
    (closed, boundary), = duckdb_rows(odd_dir, """
        SELECT count(*) FILTER (WHERE effective_end_dt IS NOT NULL
                                  AND effective_start_dt IS NOT NULL),
               count(*) FILTER (WHERE effective_start_dt = effective_end_dt + INTERVAL 60 MINUTE)
        FROM sat_person_profile""")[1]
    assert got.start_after_end_plus_1h + got.start_before_end_plus_1h + boundary == closed


def test_multiset_rows_reproduce_the_summary(spark, odd_dir):
    rows = R.recon_rows_multiset(spark, odd_dir).collect()
    summary = R.recon_summary(spark, odd_dir).first()
    assert sum(r.source_n for r in rows) - sum(r.target_n for r in rows) == summary.diff_cnt
    assert sum(max(r.source_n - r.target_n, 0) for r in rows) == summary.rows_diff_values_cnt
