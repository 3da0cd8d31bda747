"""Jobs that trace losses, rebuild the record of past checks and repair a satellite."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import gender_label
from ..operators import monthly as M
from ..operators.repair import repair_history, unplaced
from ..operators.vault import current_rows, provenance_scope
from ..plans.cases import CASE_OWNER, CASE_SOURCE
from ..session import warehouse_path, work_path
from ..sources.history import history_append, history_read, history_schema
from ..sources.warehouse import Warehouse
from .integrity import AUDIT_AS_OF, HUB_KEYS, PERSON_ENTITY, PROFILE

ENV = "prod"
# Months that the loads cover: the first run sees January 2020, the last one everything up to 2026.
FIRST_RUN, LAST_RUN = dt.datetime(2020, 2, 1), dt.datetime(2027, 1, 1)

# Source tables, the satellites they are loaded into and the natural ids there.
ARRIVALS = {
    "src_person": ("sat_person_profile", "record_source_person_id"),
    "src_person_address": ("sat_person_address", "record_source_person_address_id"),
    "src_person_condition": ("sat_person_condition", "record_source_person_condition_id"),
}


def lost_load_months(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Source rows per month of creation that never reached the vault or are no longer current there."""
    wh = Warehouse.open(spark, warehouse_dir, env=ENV)
    parts = [M.arrivals_by_month(wh.table(source), wh.table(vault).where("record_source = 'epitrax'"), vault_id)
             .select(F.lit(source).alias("source_table"), "*") for source, (vault, vault_id) in ARRIVALS.items()]
    return reduce(DataFrame.unionByName, parts)


def check_history_backfill(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Monthly row counts, shared row hashes and inverted versions since loading began.

    The runs are added to the warehouse's history of monthly checks; a rerun replaces its own rows.
    """
    wh = Warehouse.open(spark, warehouse_dir, env=ENV)
    parts = [M.monthly_checks(wh.table(name), FIRST_RUN, LAST_RUN).select(
        F.lit(ENV).alias("env"), "run_ts", F.lit(name).alias("table_name"), "metric", "value", "change")
        for name in HUB_KEYS]
    rows = reduce(DataFrame.unionByName, parts)
    path = f"{warehouse_path(spark, warehouse_dir, 'history')}/monthly_checks"
    # A row per run, table and metric, so few that one task writes one file a run.
    history_append(rows.repartition(1), path)
    return history_read(spark, path, history_schema(rows.schema)).where(F.col("env") == ENV).select(
        "run_ts", "table_name", "metric", "value", "change")


def satellite_repair_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Write a repaired copy of the person satellite, and the rows without a start beside it.

    The satellite itself stays as it is. Returns the repaired versions' keys, times and hashes.
    """
    profile = Warehouse.open(spark, warehouse_dir, env=ENV).table(PROFILE)
    path = warehouse_path(spark, warehouse_dir, "repaired", PROFILE)
    repair_history(profile, PERSON_ENTITY, AUDIT_AS_OF).write.mode("overwrite").parquet(f"{path}/versions")
    unplaced(profile).write.mode("overwrite").parquet(f"{path}/quarantine")
    return spark.read.schema(profile.schema).parquet(f"{path}/versions").select(
        *PERSON_ENTITY, "effective_start_dt", "effective_end_dt", "load_dt", "hash_id")


def person_reload_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The persons to load again, because the vault lacks them or holds other values, as new versions.

    The batch is written as a table of its own; the satellite stays as it is. ``action`` is ``replace`` where open
    versions of the person have to be closed first.
    """
    wh = Warehouse.open(spark, warehouse_dir, env=ENV)
    persons = wh.table("src_person").select(
        F.col("id").alias("record_source_person_id"), "first_name", "last_name", "birth_date",
        F.to_date("date_of_death").alias("death_date"), F.col("country_of_birth").alias("birth_country"),
        gender_label("current_gender").alias("current_gender"), gender_label("birth_gender").alias("birth_gender"))
    # Distinct first: the placeholder person has many equal versions.
    loaded = provenance_scope(current_rows(wh.table(PROFILE)), CASE_SOURCE, CASE_OWNER).select(*persons.columns).distinct()
    same = reduce(lambda a, b: a & b, [F.col(f"p.{c}").eqNullSafe(F.col(f"l.{c}")) for c in persons.columns])
    known = loaded.select("record_source_person_id", F.lit("replace").alias("action")).distinct()
    batch = persons.alias("p").join(loaded.alias("l"), same, "left_anti").join(known, "record_source_person_id", "left").fillna(
        "insert", ["action"])
    path = work_path(spark, "person_reloads", fresh=True)
    batch.write.parquet(path)
    return spark.read.schema(batch.schema).parquet(path)
