"""Reconciliation cases that users write as SQL texts, one or a whole list in a run."""

from __future__ import annotations

import dataclasses
import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import run_stamp
from ..plans.sql_cases import SqlCase, failed_sql_case, isolated, run_sql_case
from ..session import warehouse_path, work_path
from ..sources.history import history_append, history_schema, run_rows, stamp
from ..sources.warehouse import Warehouse
from .integrity import FRESHNESS_AS_OF
from .runs import ENV

ADDRESS_CASE = SqlCase(
    "epitrax", "person addresses by id",
    "SELECT id AS address_id, city, postal_code FROM src_person_address "
    "WHERE CAST(created_at AS DATE) BETWEEN '{start_time}' AND '{end_time}'",
    "SELECT record_source_person_address_id AS address_id, city, postal_code FROM sat_person_address "
    "WHERE effective_end_dt IS NULL AND CAST(load_dt AS DATE) BETWEEN '{start_time}' AND '{end_time}'",
    "city and postal code of every address")


FEMALES = SqlCase(
    "epitrax", "females", "SELECT id FROM src_person WHERE current_gender = 'F'",
    "SELECT record_source_person_id AS id FROM sat_person_profile WHERE record_source = 'epitrax' "
    "AND current_gender = 'Female' AND effective_end_dt IS NULL", "persons coded as female")
CONDITIONS = SqlCase(
    "epitrax", "conditions", "SELECT id, name FROM src_condition",
    "SELECT record_source_condition_id AS id, condition_name AS name FROM sat_condition WHERE effective_end_dt IS NULL",
    "names of all conditions")
MISTYPED = SqlCase(
    "epitrax", "mistyped", "SELECT idd FROM src_person", "SELECT record_source_person_id AS idd FROM sat_person_profile",
    "names a column that does not exist, to show how a case that can't run is reported")


def sql_case_report(spark: SparkSession, envs: dict[str, Warehouse], cases: list[SqlCase], history: str, as_of: dt.date,
                    run_ts: dt.datetime, intervals: tuple[bool, ...] = (False,), parallelism: int = 4) -> DataFrame:
    """Any list of cases in every environment, without or with their look-back window.

    One row per environment, case and interval. A case that can't run has the status ``error``, the message as
    ``detail`` and no counts, and holds no other case back. Rows are added to the history per environment;
    a case replaces its own rows of the same stamp only, recognised by source and test name.
    """
    staging = work_path(spark, "sql_cases", fresh=True)

    def run(place: int, wh: Warehouse, case: SqlCase, use: bool) -> None:
        path = f"{staging}/{wh.env}/{place}"
        try:
            run_sql_case(wh, case, as_of, use).write.parquet(path)
        except Exception as err:
            failed_sql_case(wh.spark, case, use, str(err)).write.mode("overwrite").parquet(path)

    parts = []
    for env, wh in envs.items():
        own = isolated(dataclasses.replace(wh, env=env))
        with ThreadPoolExecutor(parallelism) as pool:
            jobs = [pool.submit(run, n, own, case, use) for n, (case, use) in enumerate((c, u) for c in cases for u in intervals)]
            for job in jobs:
                job.result()
        schema = failed_sql_case(spark, cases[0], False, "").schema
        stamped = stamp(spark.read.schema(schema).parquet(f"{staging}/{env}/*"), env, run_ts)
        history_append(stamped, history, run_ts, by=("source", "test_name"))
        names = F.struct("source", "test_name").isin(*[F.struct(F.lit(c.source), F.lit(c.test_name)) for c in cases])
        parts.append(run_rows(spark, history, history_schema(stamped.schema), env, run_ts).where(names).select(*stamped.columns))
    return reduce(DataFrame.unionByName, parts)


def _environments(spark: SparkSession, warehouse_dir: str) -> dict[str, Warehouse]:
    """Production tables under their names, those of uat with ``uat_`` before them."""
    prod = Warehouse.open(spark, warehouse_dir, env=ENV)
    return {"uat": dataclasses.replace(prod, env="uat", layout="uat_{name}.parquet"), ENV: prod}


def _run(spark: SparkSession, warehouse_dir: str, cases: list[SqlCase], intervals: tuple[bool, ...]) -> DataFrame:
    history = f"{warehouse_path(spark, warehouse_dir, 'history')}/sql_case_results"
    return sql_case_report(spark, _environments(spark, warehouse_dir), cases, history, FRESHNESS_AS_OF, run_stamp(), intervals)


def sql_case_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The address case written as SQL, in both environments, with its look-back window on and off."""
    return _run(spark, warehouse_dir, [ADDRESS_CASE], (True, False)).select(
        "env", "use_time_interval", "source_cnt", "target_cnt", "diff_cnt", "completion_pct", "rows_diff_values_cnt",
        "target_only_cnt")


def sql_suite_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """A list of SQL cases in both environments at once, those that can't run included."""
    return _run(spark, warehouse_dir, [FEMALES, CONDITIONS, MISTYPED], (False,)).select(
        "env", "test_name", "status", "source_cnt", "target_cnt", "rows_diff_values_cnt", "target_only_cnt")
