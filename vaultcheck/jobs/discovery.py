"""Audits of databases that nobody described: their tables, columns and keys are found by looking."""

from __future__ import annotations

import dataclasses
import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import run_stamp
from ..operators.column_match import best_matches, column_overlaps
from ..operators.keys import shortest_keys
from ..plans.audits import catalog_tables
from ..plans.live import audit_by_columns, can_be_audited
from ..session import warehouse_path, work_path
from ..sources.catalog import CatalogSnapshot, snapshot_from_frames
from ..sources.live import attached, describe_databases, snapshot_of_descriptions, store_snapshot
from ..sources.warehouse import Warehouse
from .integrity import AUDIT_AS_OF
from .runs import ENV, record_in_batches

VAULT_TABLES = ("src_", "sat_", "link_")
# Tables that no catalog declares keys for: replicas, those of uat too, and links.
KEYLESS_TABLES = ("src_", "uat_src_", "link_")
# Replica tables and the satellites that are loaded from them.
LOADED_FROM = {"src_person": "sat_person_profile", "src_person_address": "sat_person_address",
               "src_person_condition": "sat_person_condition", "src_condition": "sat_condition"}
LIVE_COLUMNS = ("env", "table_name", "column_cnt", "row_cnt", "hash_id_duplications", "start_after_or_equals_end", "end_in_future")


def live_audit(spark: SparkSession, databases: dict[str, str], catalog_folder: str, history: str,
               as_of: dt.datetime, run_ts: dt.datetime) -> DataFrame:
    """Audit live databases, given by environment, with the checks that their tables' columns allow.

    What was found is stored in ``catalog_folder`` as catalog tables, which the drift reports can read;
    the results are added to ``history``. A table that fails is named in an error after all others are kept.
    """
    described = describe_databases(spark, databases, work_path(spark, "descriptions", fresh=True))
    store_snapshot(snapshot_of_descriptions(described), catalog_folder)
    catalog = CatalogSnapshot.read(Warehouse(spark, catalog_folder))
    parts = []
    for env, database in databases.items():
        wh = Warehouse.from_catalog(spark, database, env)
        names = [name for name, columns in catalog_tables(catalog.env(env)).items() if can_be_audited(columns)]
        if names:
            parts.append(record_in_batches(spark, lambda part: audit_by_columns(part, as_of), wh.tables(*names), history, env, run_ts))
    if not parts:
        raise ValueError(f"no table of {databases} has columns to check")
    return reduce(DataFrame.unionByName, parts)


def live_audit_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Repeated hashes and broken versions of two live databases, found without a stored catalog.

    The folder's tables are attached as databases for the run, those of uat by their names without ``uat_``.
    """
    prod = Warehouse.open(spark, warehouse_dir, env=ENV)
    uat = dataclasses.replace(prod, env="uat", layout="uat_{name}.parquet")
    vault = lambda wh: [name for name in wh.names() if name.startswith(VAULT_TABLES)]
    with attached(uat, vault(uat)) as of_uat, attached(prod, vault(prod)) as of_prod:
        found = live_audit(spark, {"uat": of_uat, ENV: of_prod}, work_path(spark, "live_catalogs", fresh=True),
                           f"{warehouse_path(spark, warehouse_dir, 'history')}/live_checks", AUDIT_AS_OF, run_stamp())
        return found.select(*LIVE_COLUMNS)


def discover_keys(tables: dict[str, DataFrame], parallelism: int = 4) -> dict[str, tuple[list[list[str]], int]]:
    """Per table, its shortest keys and how many rows repeat another one; some tables at a time."""
    with ThreadPoolExecutor(parallelism) as pool:
        return dict(zip(tables, pool.map(shortest_keys, tables.values())))


def key_discovery_run(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The shortest keys of replica and link tables, which declare none.

    The first key of each table is also stored, with its columns, as a catalog for the key and date audits:
    ``CatalogSnapshot.read`` finds the latest one with `discovered_catalog`.
    """
    wh = dataclasses.replace(Warehouse.open(spark, warehouse_dir, env=ENV), schemas={})
    tables = wh.tables(*[name for name in wh.names() if name.startswith(KEYLESS_TABLES)])
    found = discover_keys(tables)
    chosen = {name: keys[0] for name, (keys, _) in found.items() if keys}
    folder = f"{warehouse_path(spark, warehouse_dir, 'discovered_keys')}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    store_snapshot(snapshot_from_frames(spark, ENV, tables, chosen), folder)
    rows = [(name, key, repeated) for name, (keys, repeated) in found.items() for key in keys]
    return spark.createDataFrame(rows, "table_name string, key_columns array<string>, repeated_row_cnt bigint")


def discovered_catalog(spark: SparkSession, warehouse_dir: str) -> CatalogSnapshot:
    """The catalog that the latest `key_discovery_run` of a warehouse stored."""
    folder = warehouse_path(spark, warehouse_dir, "discovered_keys")
    runs = Warehouse(spark, folder, layout="{name}").names()
    return CatalogSnapshot.read(Warehouse(spark, f"{folder}/{runs[-1]}", schemas={}))


def source_column_map(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Which replica column feeds which vault column, judged by their values alone."""
    wh = dataclasses.replace(Warehouse.open(spark, warehouse_dir, env=ENV), schemas={})
    return reduce(DataFrame.unionByName, [
        best_matches(column_overlaps(wh.table(source), wh.table(target))).select(
            F.lit(source).alias("source_table"), F.lit(target).alias("vault_table"), "source_column",
            F.col("target_column").alias("vault_column"), "overlap")
        for source, target in LOADED_FROM.items()])
