"""Integrity jobs against plain-SQL statements of the same results."""

import pytest

from vaultcheck.jobs import integrity as J

from .oracle import assert_same, duckdb_rows

NAMES = ["current_versions", "gender_recode", "vault_traverse", "optional_satellite",
         "hash_duplicates", "hash_duplicate_values", "key_duplicates", "key_duplicate_groups",
         "multiple_current_versions", "orphan_links", "interval_inverted", "interval_tolerance",
         "interval_future_end", "interval_gaps", "interval_overlaps", "interval_gap_rows",
         "interval_overlap_rows",
         "interval_fault_rows", "hub_key_consistency", "misowned_rows", "column_null_profile", "load_freshness", "unlinked_entities"]


def test_duplicate_lists_agree_with_counts(spark, sf001):
    assert (J.hash_duplicate_values(spark, sf001).count()
            == J.hash_duplicates(spark, sf001).first()[0])
    assert (J.key_duplicate_groups(spark, sf001).count()
            == J.key_duplicates(spark, sf001).first()[0])


def test_fault_rows_reproduce_counts(spark, sf001):
    rows = J.interval_fault_rows(spark, sf001)
    assert rows.filter("inverted").count() == J.interval_inverted(spark, sf001).first()[0]
    assert rows.filter("beyond_tolerance").count() == \
        J.interval_tolerance(spark, sf001).first()["start_after_end_plus_1h"]
    assert rows.filter("future_end").count() == J.interval_future_end(spark, sf001).first()[0]


def _exact(folder, sql):
    return {r[0]: r[1:] for r in duckdb_rows(folder, sql)[1]}


def test_approx_distinct_keys_within_tolerance(spark, sf001):
    exact = _exact(sf001, """
        SELECT 'sat_person_profile', count(*), count(DISTINCT h_person_sid) FROM sat_person_profile
        UNION ALL SELECT 'sat_person_address', count(*), count(DISTINCT h_person_sid)
          FROM sat_person_address
        UNION ALL SELECT 'sat_person_condition', count(*), count(DISTINCT h_person_condition_sid)
          FROM sat_person_condition
        UNION ALL SELECT 'sat_condition', count(*), count(DISTINCT h_condition_sid) FROM sat_condition
        UNION ALL SELECT 'link_person_condition', count(*), count(DISTINCT h_person_sid)
          FROM link_person_condition""")
    got = {r.table_name: r for r in J.approx_distinct_keys(spark, sf001).collect()}
    assert set(got) == set(exact)
    for name, (rows, distinct) in exact.items():
        assert got[name].row_cnt == rows
        assert abs(got[name].approx_distinct_keys - distinct) <= 0.05 * distinct


def test_load_latency_quantiles_within_tolerance(spark, sf001):
    got = {r.table_name: r for r in J.load_latency_quantiles(spark, sf001).collect()}
    for name in J.SATELLITES:
        (p50, p90), = [r for r in duckdb_rows(sf001, f"""
            WITH d AS (SELECT date_diff('microsecond', effective_start_dt, load_dt) / 3600000000.0 AS h
                       FROM {name} WHERE effective_start_dt IS NOT NULL AND load_dt IS NOT NULL)
            SELECT quantile_disc(h, 0.5), quantile_disc(h, 0.9) FROM d""")[1]]
        assert abs(got[name].p50_hours - p50) <= 0.05 * abs(p50)
        assert abs(got[name].p90_hours - p90) <= 0.05 * abs(p90)


def test_version_count_profile(spark, odd_dir):
    got = {r.table_name: r for r in J.version_count_profile(spark, odd_dir).collect()}
    for name, entity in J.SATELLITE_ENTITIES.items():
        keys = ", ".join(entity)
        (entities, rows, top, p50, p99), = duckdb_rows(odd_dir, f"""
            WITH v AS (SELECT count(*) AS n FROM {name} GROUP BY {keys})
            SELECT count(*), sum(n), max(n), quantile_disc(n, 0.5), quantile_disc(n, 0.99)
            FROM v""")[1]
        r = got[name]
        assert (r.entity_cnt, r.row_cnt, r.max_versions) == (entities, rows, top)
        assert (r.p50_versions, r.p99_versions) == (p50, p99)


def test_sequence_listings_agree_with_counts(spark, odd_dir):
    assert J.interval_gap_rows(spark, odd_dir).count() == J.interval_gaps(spark, odd_dir).first()[0]
    assert (J.interval_overlap_rows(spark, odd_dir).count()
            == J.interval_overlaps(spark, odd_dir).first()[0])
