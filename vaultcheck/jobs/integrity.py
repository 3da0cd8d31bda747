"""Integrity reports over the vault: uniqueness, version histories, links and profiles."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import gender_label
from ..functions.time import window_bounds
from ..operators import profile as P
from ..operators import temporal as T
from ..operators import uniqueness as U
from ..operators import vault as V
from ..sources.warehouse import Warehouse

# Audit time of the history checks, zoneless.
AUDIT_AS_OF = dt.datetime(2027, 1, 1)
# Day the load-freshness report looks back from (the last day the loads cover).
FRESHNESS_AS_OF = dt.date(2026, 12, 31)
PROFILE = "sat_person_profile"
# Declared primary key of the person profile satellite.
PROFILE_KEY = ("h_person_sid", "record_owner", "load_dt")
# A vault entity: hub key and owning unit.
PERSON_ENTITY = ("h_person_sid", "record_owner")

# Hub key each vault table is profiled by.
HUB_KEYS = {
    "sat_person_profile": "h_person_sid",
    "sat_person_address": "h_person_sid",
    "sat_person_condition": "h_person_condition_sid",
    "sat_condition": "h_condition_sid",
    "link_person_condition": "h_person_sid",
}
SATELLITES = ("sat_person_profile", "sat_person_address", "sat_person_condition", "sat_condition")


def _profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Warehouse.open(spark, warehouse_dir).table(PROFILE)


def current_versions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Open versions of the person profile satellite, all columns, repeats kept."""
    return V.current_rows(_profile(spark, warehouse_dir))


def gender_recode(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Replica persons' birth gender codes as the vault's labels."""
    p = Warehouse.open(spark, warehouse_dir).table("src_person")
    return p.select("id", gender_label("birth_gender").alias("birth_gender_label"))


def vault_traverse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Current person-case-condition combinations through the link, owner matched throughout."""
    wh = Warehouse.open(spark, warehouse_dir)
    return V.vault_traverse(wh.table("sat_person_profile"), wh.table("link_person_condition"),
                            wh.table("sat_person_condition"), wh.table("sat_condition"))


def optional_satellite(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Current case-system persons with their optional current addresses."""
    wh = Warehouse.open(spark, warehouse_dir)
    persons = V.provenance_scope(V.current_rows(wh.table("sat_person_profile")), "epitrax")
    addresses = wh.table("sat_person_address").select(
        "h_person_sid", V.OWNER, V.END, "record_source_person_address_id", "address_line")
    joined = V.optional_satellite(
        persons.select("h_person_sid", V.OWNER, "record_source_person_id"), addresses,
        "h_person_sid")
    return joined.select("record_source_person_id", V.OWNER, "record_source_person_address_id",
                         "address_line")


def hash_duplicates(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Number of row-hash values shared by more than one profile row."""
    return U.hash_duplicates(_profile(spark, warehouse_dir))


def hash_duplicate_values(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each shared row-hash value with its rows and distinct rows."""
    return U.duplicate_groups(_profile(spark, warehouse_dir), ["hash_id"])


def key_duplicates(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Number of declared-key values shared by more than one profile row."""
    return U.key_duplicates(_profile(spark, warehouse_dir), PROFILE_KEY)


def key_duplicate_groups(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each shared declared-key value: reloaded copies (one distinct row) or conflicting versions."""
    return U.duplicate_groups(_profile(spark, warehouse_dir), list(PROFILE_KEY))


def multiple_current_versions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Person entities with more than one open version."""
    return U.multiple_current_versions(_profile(spark, warehouse_dir), PERSON_ENTITY)


def orphan_links(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per owner: link rows whose person, case or condition has no satellite row under that owner."""
    wh = Warehouse.open(spark, warehouse_dir)
    return V.orphan_links(wh.table("link_person_condition"), {
        "no_person": (wh.table("sat_person_profile"), "h_person_sid"),
        "no_case": (wh.table("sat_person_condition"), "h_person_condition_sid"),
        "no_condition": (wh.table("sat_condition"), "h_condition_sid"),
    })


def interval_inverted(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Closed profile versions starting at or after their end."""
    return T.interval_counts(_profile(spark, warehouse_dir)).select("start_after_or_equals_end")


def interval_tolerance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Closed profile versions starting beyond end + 1 hour, and (literal test) before it."""
    return T.interval_counts(_profile(spark, warehouse_dir)).select(
        "start_after_end_plus_1h", "start_before_end_plus_1h")


def interval_future_end(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Closed profile versions ending after the audit time."""
    return T.interval_counts(_profile(spark, warehouse_dir), as_of=AUDIT_AS_OF).select(
        "end_in_future")


def interval_gaps(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Profile versions starting after their entity's previous version ended."""
    return T.sequence_counts(_profile(spark, warehouse_dir), PERSON_ENTITY).select(
        "gap_btw_start_and_prevend")


def interval_overlaps(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Profile versions starting before their entity's previous version ended."""
    return T.sequence_counts(_profile(spark, warehouse_dir), PERSON_ENTITY).select(
        "overlapping_versions")


def interval_gap_rows(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The profile versions that leave a gap after the previous version, with its length."""
    return T.interval_gap_rows(_profile(spark, warehouse_dir), PERSON_ENTITY)


def interval_overlap_rows(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The profile versions that start before the previous version ended, with the overlap."""
    return T.interval_overlap_rows(_profile(spark, warehouse_dir), PERSON_ENTITY)


def interval_fault_rows(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Closed profile versions failing a single-row interval test, with the three flags."""
    keep = ["h_person_sid", "record_owner", "effective_start_dt", "effective_end_dt", "load_dt",
            "hash_id"]
    return T.interval_fault_rows(_profile(spark, warehouse_dir), AUDIT_AS_OF, keep)


def hub_key_consistency(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Natural ids with several hub keys and hub keys with several natural ids, per source."""
    return U.hub_key_consistency(_profile(spark, warehouse_dir))


def approx_distinct_keys(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per vault table: exact rows and an estimate of distinct hub keys."""
    wh = Warehouse.open(spark, warehouse_dir)
    parts = [P.approx_distinct_keys(wh.table(name), name, key) for name, key in HUB_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def load_latency_quantiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per satellite: approximate median and 90th percentile of the load delay in hours."""
    wh = Warehouse.open(spark, warehouse_dir)
    parts = [P.load_latency_quantiles(wh.table(name), name) for name in SATELLITES]
    return reduce(DataFrame.unionByName, parts)




def misowned_rows(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Address and link rows under an owner that never holds the person, though others do."""
    wh = Warehouse.open(spark, warehouse_dir)
    holders = wh.table("sat_person_profile").select("h_person_sid", V.OWNER)
    parts = [V.misowned_rows(wh.table(name).select("h_person_sid", V.OWNER), holders,
                             "h_person_sid", name)
             for name in ("sat_person_address", "link_person_condition")]
    return reduce(DataFrame.unionByName, parts)


# Entity of each satellite: hub key and owner.
SATELLITE_ENTITIES = {
    "sat_person_profile": ["h_person_sid", "record_owner"],
    "sat_person_address": ["h_person_sid", "record_source_person_address_id", "record_owner"],
    "sat_person_condition": ["h_person_condition_sid", "record_owner"],
    "sat_condition": ["h_condition_sid", "record_owner"],
}


def version_count_profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per satellite: entities, rows and how many versions entities carry (max, p50, p99)."""
    wh = Warehouse.open(spark, warehouse_dir)
    parts = [P.version_count_profile(wh.table(name), name, entity)
             for name, entity in SATELLITE_ENTITIES.items()]
    return reduce(DataFrame.unionByName, parts)


def load_freshness(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per vault table and owner: last load, days since it and rows loaded in the last 30 days."""
    wh = Warehouse.open(spark, warehouse_dir)
    bounds = window_bounds(FRESHNESS_AS_OF, 30)
    parts = [P.load_freshness(wh.table(name), name, FRESHNESS_AS_OF, bounds) for name in HUB_KEYS]
    return reduce(DataFrame.unionByName, parts)


def unlinked_entities(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Current person, case and condition entities that no person-condition link row references."""
    wh = Warehouse.open(spark, warehouse_dir)
    link = wh.table("link_person_condition")
    parts = [V.unlinked_keys(wh.table(name), link, hub, name)
             for name, hub in (("sat_person_profile", "h_person_sid"),
                               ("sat_person_condition", "h_person_condition_sid"),
                               ("sat_condition", "h_condition_sid"))]
    return reduce(DataFrame.unionByName, parts)


def column_null_profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per vault table and column: rows, NULLs and the NULL share."""
    wh = Warehouse.open(spark, warehouse_dir)
    parts = [P.column_null_profile(wh.table(name), name) for name in HUB_KEYS]
    return reduce(DataFrame.unionByName, parts)
