"""Audit runs that keep a history, and the combined warehouse audit.

Each run computes its rows, stamps them with the environment and one run time,
appends them to its history (partitioned by environment and run, so a rerun of
the same stamp replaces its own rows) and returns that run's rows read back from
the history.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
import time
import traceback
import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import literal_frame
from ..functions.time import ntz, run_stamp
from ..operators import drift as D
from ..plans import audits as A
from ..session import warehouse_path, work_path
from ..sources.catalog import CatalogSnapshot
from ..sources.history import (history_append, history_read, history_schema, report_export,
                               run_rows, stamp)
from ..sources.history import run_id as history_run_id
from ..sources.warehouse import Warehouse
from .integrity import AUDIT_AS_OF

ENV = "prod"
ENVS = ("uat", "prod")


def _history_root(spark: SparkSession, warehouse_dir: str) -> str:
    """Histories of one warehouse live together and outlast the session."""
    return warehouse_path(spark, warehouse_dir, "history")


def _vault(wh: Warehouse, catalog: CatalogSnapshot) -> dict[str, DataFrame]:
    """Every table of the warehouse that its catalog describes."""
    return wh.tables(*A.catalog_layout(catalog, only=wh.names()))


def _record(spark: SparkSession, rows: DataFrame, path: str, env: str,
            run_ts: dt.datetime) -> DataFrame:
    stamped = stamp(rows, env, run_ts)
    history_append(stamped, path, run_ts)
    return run_rows(spark, path, history_schema(stamped.schema), env, run_ts).select(
        *stamped.columns)


# Tables audited per job: a union of thousands of per-table aggregates plans slowly and
# fails as a whole, so large catalogs are audited in batches.
TABLES_PER_BATCH = 50


def record_in_batches(spark: SparkSession, audit, tables: dict[str, DataFrame], path: str,
                      env: str, run_ts: dt.datetime,
                      batch_size: int = TABLES_PER_BATCH) -> DataFrame:
    """Audit ``tables`` a batch at a time and add the whole run to the history at once.

    ``audit(subset)`` builds the rows of a subset of the tables. Each batch is written
    to a staging folder of the run; a batch that fails is retried one table at a
    time, so one broken table costs only its own row. The staged rows then replace
    the run's partition in the history in a single write. Tables that still fail are
    named in the error raised after the successful rows are recorded.
    """
    staging = f"{path}_staging/{history_run_id(run_ts)}/{env}/{uuid.uuid4().hex}"
    names = sorted(tables)
    failed: dict[str, str] = {}
    schema = None

    def stage(subset: list[str], name: str) -> None:
        nonlocal schema
        rows = audit({t: tables[t] for t in subset})
        rows.write.mode("overwrite").parquet(f"{staging}/batch={name}")
        schema = schema or rows.schema

    for start in range(0, len(names), batch_size):
        batch = names[start:start + batch_size]
        try:
            stage(batch, str(start))
            continue
        except Exception:
            pass
        for t in batch:
            try:
                stage([t], f"{start}_{t}")
            except Exception as err:
                failed[t] = str(err)
    out = None
    if schema is not None:
        rows = spark.read.schema(schema).parquet(staging).drop("batch")
        out = _record(spark, rows, path, env, run_ts)
    if failed:
        raise RuntimeError(f"audit failed for {sorted(failed)}: {failed}")
    return out


def reconciliation_report(spark: SparkSession, wh: Warehouse, history: str,
                          run_ts: dt.datetime) -> DataFrame:
    rows = A.reconciliation(wh)
    out = _record(spark, rows, history, wh.env, run_ts)
    return out.select("env", "run_ts", "source", "test_name", *A.RECON_METRICS)


def reconciliation_suite(spark: SparkSession, envs: dict[str, Warehouse], history: str,
                         run_ts: dt.datetime, cases=A.CASES) -> DataFrame:
    """Every case in every environment, one stamped row per (environment, case).

    Each environment's rows are appended to the history on their own, so a failing
    environment does not hold back the others' results.
    """
    parts = []
    for env, wh in envs.items():
        rows = A.reconciliation(dataclasses.replace(wh, env=env), cases)
        parts.append(_record(spark, rows, history, env, run_ts))
    return reduce(DataFrame.unionByName, parts)


def reconciliation_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Run every reconciliation case, append the stamped metrics to the check history."""
    wh = Warehouse.open(spark, warehouse_dir, env=ENV)
    history = f"{_history_root(spark, warehouse_dir)}/reconciliation"
    return reconciliation_report(spark, wh, history, run_stamp())


def hash_id_audit_report(spark: SparkSession, wh: Warehouse, history: str,
                         run_ts: dt.datetime, layout: A.Layout | None = None) -> DataFrame:
    """Append one hash audit run; ``layout`` is the catalog layout when already read."""
    catalog = CatalogSnapshot.read(wh).env(wh.env)
    tables = _vault(wh, catalog)
    layout = layout if layout is not None else A.catalog_layout(catalog, only=tables)
    return record_in_batches(
        spark, lambda sub: A.hash_id_audit(sub, catalog, layout=layout), tables, history,
        wh.env, run_ts)


def hash_id_audit_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Duplicated row hashes of every catalogued vault table with a hash_id, appended to history."""
    wh = Warehouse.open(spark, warehouse_dir, env=ENV)
    history = f"{_history_root(spark, warehouse_dir)}/hash_id_checks"
    return hash_id_audit_report(spark, wh, history, run_stamp())


def primary_key_audit_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Declared keys from the catalog and their duplicated values per table, appended to history."""
    wh = Warehouse.open(spark, warehouse_dir, env=ENV)
    catalog = CatalogSnapshot.read(wh).env(ENV)
    history = f"{_history_root(spark, warehouse_dir)}/model_checks"
    tables = _vault(wh, catalog)
    layout = A.catalog_layout(catalog, only=tables)
    return record_in_batches(
        spark, lambda sub: A.primary_key_audit(sub, catalog, layout=layout), tables, history,
        ENV, run_stamp())


def temporal_audit_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Version-history audits of every eligible versioned table, appended to history."""
    wh = Warehouse.open(spark, warehouse_dir, env=ENV)
    catalog = CatalogSnapshot.read(wh).env(ENV)
    history = f"{_history_root(spark, warehouse_dir)}/date_checks"
    tables = _vault(wh, catalog)
    layout = A.catalog_layout(catalog, only=tables)
    return record_in_batches(
        spark, lambda sub: A.temporal_audit(sub, catalog, AUDIT_AS_OF, layout=layout), tables,
        history, ENV, run_stamp())


# Stamps of the history demonstration: two runs, then the first run restarted.
HISTORY_DEMO_STAMPS = (dt.datetime(2027, 1, 1, 6), dt.datetime(2027, 1, 2, 6),
                       dt.datetime(2027, 1, 1, 6))


def check_history_append(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Hash audits appended to a new history three times, the third a restart of the first.

    Returns the whole history: one row per run and table, the restarted run having
    replaced its own rows.
    """
    wh = Warehouse.open(spark, warehouse_dir, env=ENV)
    history = work_path(spark, "history_runs", fresh=True)
    schema = history_schema(A.HASH_AUDIT_SCHEMA)
    if not history_read(spark, history, schema).isEmpty():
        raise RuntimeError(f"a new history is expected at {history}")
    layout = A.catalog_layout(CatalogSnapshot.read(wh).env(wh.env), only=wh.names())
    for run_ts in HISTORY_DEMO_STAMPS:
        hash_id_audit_report(spark, wh, history, run_ts, layout)
    return (history_read(spark, history, schema)
            .select("env", "run_ts", "table_name", "hash_id_duplications"))


# ------------------------------------------------------------------ combined audit

FAMILIES = {
    "reconciliation": A.Family("reconciliation", "test_name",
                               faults=("diff_cnt", "mismatched_col_cnt", "rows_diff_values_cnt",
                                       "target_only_cnt"),
                               info=("source_cnt", "target_cnt", "completion_pct")),
    "hash_id": A.Family("hash_id", "table_name", faults=("hash_id_duplications",)),
    "primary_key": A.Family("primary_key", "table_name", faults=("pk_duplicates",)),
    "temporal": A.Family("temporal", "table_name",
                         faults=("start_after_or_equals_end", "start_after_end_plus_1h",
                                 "end_in_future", "gap_btw_start_and_prevend"),
                         info=("start_before_end_plus_1h",)),
    "schema_drift": A.Family("schema_drift", "table_name",
                             faults=("cols_only_in_uat", "cols_only_in_prod", "key_sets_differ")),
    "view_presence": A.Family("view_presence", "view_name", faults=("one_side_only",)),
    "view_definition": A.Family("view_definition", "view_name", faults=("differs",)),
}


# Families that compare the two environments' catalogs; they run once, under both names.
DRIFT = ("schema_drift", "view_presence", "view_definition")


def _family_result(name: str, wh: Warehouse, catalog: CatalogSnapshot, cases=A.CASES,
                   as_of: dt.datetime = AUDIT_AS_OF) -> DataFrame:
    """A family's wide result for one environment."""
    if name == "reconciliation":
        return A.reconciliation(wh, cases)
    if name not in DRIFT:
        env_catalog = catalog.env(wh.env)
        tables = _vault(wh, env_catalog)
    if name == "hash_id":
        return A.hash_id_audit(tables, env_catalog)
    if name == "primary_key":
        return A.primary_key_audit(tables, env_catalog)
    if name == "temporal":
        return A.temporal_audit(tables, env_catalog, as_of)
    left, right = ENVS
    if name == "schema_drift":
        pairs = D.table_pairs(catalog, left, right)
        return pairs.select("table_name",
                            F.size(f"cols_only_in_{left}").alias(f"cols_only_in_{left}"),
                            F.size(f"cols_only_in_{right}").alias(f"cols_only_in_{right}"),
                            (F.col(f"{left}_primary_keys") != F.col(f"{right}_primary_keys"))
                            .cast("int").alias("key_sets_differ"))
    if name == "view_presence":
        return D.view_presence(catalog, left, right).select(
            "view_name", F.lit(1).alias("one_side_only"))
    if name == "view_definition":
        return D.view_definition_drift(catalog, left, right).select(
            "view_name", F.lit(1).alias("differs"))
    raise ValueError(name)


STATUS_ROWS = "subject string, metric string, value double, status string, detail string"


def _write_family(spark: SparkSession, env: str, wh: Warehouse, name: str, family: A.Family,
                  target: str, cases, as_of: dt.datetime, catalog: CatalogSnapshot | None, partial: bool) -> None:
    parts = []
    try:
        catalog = catalog or CatalogSnapshot.read(wh)
        if name == "reconciliation":
            cases, absent = A.split_by_tables(wh, cases)
            parts = [_status_rows(spark, [(case, "absent" if partial else "error", message) for case, message in absent.items()])]
        if name != "reconciliation" or cases:
            parts.append(A.to_status_rows(_family_result(name, wh, catalog, cases, as_of), family).drop("check"))
        reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(target)
    except Exception as err:
        detail = "".join(traceback.format_exception_only(type(err), err)).strip()
        _status_rows(spark, [(None, "error", detail)]).write.mode("overwrite").parquet(target)


def _status_rows(spark: SparkSession, rows: list[tuple[str | None, str, str]]) -> DataFrame:
    """Report rows without a metric: (subject, status, detail)."""
    return literal_frame(spark, [(subject, None, None, status, detail) for subject, status, detail in rows],
                         STATUS_ROWS)


def run_tagged(spark: SparkSession, tasks: dict[str, Callable[[], None]], parallelism: int, limit: float) -> list[str]:
    """Run tasks from a few threads and return the names of those that took more than ``limit`` seconds.

    Spark jobs of a late task are cancelled; the call does not wait for its thread any longer. Time counts from
    a task's own start.
    """
    sc, started, late = spark.sparkContext, {}, []
    tags = {name: uuid.uuid4().hex for name in tasks}

    def tagged(name: str) -> None:
        started[name] = time.monotonic()
        sc.addJobTag(tags[name])
        try:
            tasks[name]()
        finally:
            sc.removeJobTag(tags[name])

    pool = ThreadPoolExecutor(max_workers=parallelism)
    running = {pool.submit(tagged, name): name for name in tasks}
    try:
        while running:
            for done in wait(running, timeout=0.5, return_when=FIRST_COMPLETED).done:
                running.pop(done)
                done.result()
            for future, name in list(running.items()):
                if name in started and time.monotonic() - started[name] > limit:
                    sc.cancelJobsWithTag(tags[name])
                    late.append(running.pop(future))
    finally:
        pool.shutdown(wait=False, cancel_futures=True)
    return late


def warehouse_audit(spark: SparkSession, envs: dict[str, Warehouse], run_dir: str,
                    run_ts: dt.datetime, parallelism: int = 7, cases=A.CASES,
                    as_of: dt.datetime = AUDIT_AS_OF, catalog: CatalogSnapshot | None = None,
                    partial: tuple[str, ...] = (), limit: float = 6 * 3600) -> DataFrame:
    """Run every vault family in every environment, and the drift between them once.

    A family that fails, or takes more than ``limit`` seconds, yields an ``error`` row. So does each
    reconciliation case whose tables are missing; in environments named in ``partial``, which hold only some of
    the tables, its status is ``absent`` instead. ``catalog`` describes both environments; without it each
    warehouse is expected to hold a snapshot.

    Each (environment, family) is planned and written on its own, so one broken
    table or check cannot take the others down. Families are submitted from a few
    driver threads at once, so small jobs share the cluster instead of queueing.
    The report is the union of what was written, read back from ``run_dir``.
    """
    families = [(env, wh, name) for env, wh in envs.items() for name in FAMILIES if name not in DRIFT]
    families += [("-".join(ENVS), list(envs.values())[-1], name) for name in DRIFT]
    paths = {f"{env}/{name}": f"{run_dir}/{env}/{name}" for env, _, name in families}
    tasks = {f"{env}/{name}": functools.partial(_write_family, spark, env, wh, name, FAMILIES[name], f"{run_dir}/{env}/{name}",
                                           cases, as_of, catalog, env in partial) for env, wh, name in families}
    for name in run_tagged(spark, tasks, parallelism, limit):
        # A folder of its own, as the late family may still write to the other one.
        paths[name] += "_late"
        _status_rows(spark, [(None, "error", f"cancelled after {limit:g} seconds")]).write.parquet(paths[name])
    report = reduce(DataFrame.unionByName, [
        spark.read.schema(STATUS_ROWS).parquet(path).select(F.lit(name.split("/")[0]).alias("env"), ntz(run_ts).alias("run_ts"),
                                                           F.lit(name.split("/")[1]).alias("check"), "*")
        for name, path in paths.items()])
    report_export(report, f"{run_dir}_report")
    return report


def warehouse_audit_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """All seven check families as one status report.

    The folder holds production tables under their names and those of uat with ``uat_``
    before them; uat has only some of the tables, and its other cases are reported as absent.
    """
    prod = Warehouse.open(spark, warehouse_dir, env=ENV)
    uat = dataclasses.replace(prod, env="uat", layout="uat_{name}.parquet")
    run_dir = work_path(spark, "audit_runs", fresh=True)
    return warehouse_audit(spark, {"uat": uat, "prod": prod}, run_dir, run_stamp(),
                           catalog=CatalogSnapshot.read(prod), partial=("uat",))
