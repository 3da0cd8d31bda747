"""Plan properties: JVM-only expressions, pruned scans and pushed filters."""

import contextlib
import io

import pytest

from vaultcheck.jobs import catalog, integrity, reconcile

JOBS = {**{n: getattr(reconcile, n) for n in (
            "recon_summary", "recon_rows_keyed", "recon_rows_positional", "case_addresses",
            "case_conditions_large", "case_named_condition", "condition_cohort_recon")},
        **{n: getattr(integrity, n) for n in (
            "vault_traverse", "hash_duplicate_values", "interval_gaps", "interval_fault_rows",
            "orphan_links", "approx_distinct_keys", "load_latency_quantiles",
            "hub_key_consistency")},
        **{n: getattr(catalog, n) for n in ("table_details", "key_drift",
                                             "view_definition_run")}}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plans(spark, sf0001, name):
    text = plan_text(JOBS[name](spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                   "MapInPandas"):
        assert marker not in text, (name, marker)


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(integrity.hash_duplicates(spark, sf0001))
    assert "ReadSchema: struct<hash_id:string>" in text
    text = plan_text(integrity.interval_future_end(spark, sf0001))
    assert "ReadSchema: struct<effective_end_dt:timestamp_ntz>" in text


def test_current_version_filters_reach_the_scan(spark, sf0001):
    text = plan_text(reconcile.recon_counts(spark, sf0001))
    assert "IsNull(effective_end_dt)" in text
    assert "EqualTo(record_source,epitrax)" in text and "EqualTo(record_owner,CDB)" in text


def test_keyed_and_multiset_comparisons_need_no_join(spark, sf0001):
    for job in (reconcile.recon_rows_keyed, reconcile.recon_rows_multiset,
                reconcile.recon_summary):
        text = plan_text(job(spark, sf0001))
        assert "Join" not in text, job.__name__
        assert "Union" in text


def test_look_back_window_reaches_the_scan(spark, sf0001):
    text = plan_text(reconcile.recon_windowed(spark, sf0001))
    assert "GreaterThanOrEqual(created_at," in text and "LessThan(created_at," in text
    text = plan_text(reconcile.case_addresses_windowed(spark, sf0001))
    assert "GreaterThanOrEqual(load_dt," in text
