"""Data Vault building blocks: current versions, provenance scopes and owner-aware joins.

An entity of the vault is a hub key *and* an owner: one person can be loaded under
several owning units, so every join between satellites and links matches
``record_owner`` as well as the hub key.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OWNER = "record_owner"
SOURCE = "record_source"
START = "effective_start_dt"
END = "effective_end_dt"
LOAD = "load_dt"


def current_rows(df: DataFrame, end: str = END) -> DataFrame:
    """Open versions: rows whose end is NULL. Repeated rows are kept."""
    return df.filter(F.col(end).isNull())


def closed_rows(df: DataFrame, end: str = END) -> DataFrame:
    return df.filter(F.col(end).isNotNull())


def provenance_scope(df: DataFrame, source: str | None = None, owner: str | None = None) -> DataFrame:
    """Rows of one feeding system and/or one owning unit."""
    if source is not None:
        df = df.filter(F.col(SOURCE) == F.lit(source))
    if owner is not None:
        df = df.filter(F.col(OWNER) == F.lit(owner))
    return df


def owner_join(left: DataFrame, right: DataFrame, hub_key: str | Iterable[str],
               how: str = "inner", match_owner: bool = True) -> DataFrame:
    """Join on the hub key and, unless switched off, the owner. NULL keys never match."""
    keys = [hub_key] if isinstance(hub_key, str) else list(hub_key)
    if match_owner:
        keys = keys + [OWNER]
    return left.join(right, on=keys, how=how)


def optional_satellite(parent: DataFrame, satellite: DataFrame, hub_key: str,
                       filter_after: bool = False, end: str = END) -> DataFrame:
    """Attach an optional satellite's current rows to ``parent``, keeping parents without one.

    By default the current-row filter applies before the join, so a parent whose
    satellite rows are all closed is kept with NULLs. ``filter_after=True`` filters
    after the join instead, which drops such parents.
    """
    if not filter_after:
        return owner_join(parent, current_rows(satellite, end), hub_key, how="left")
    joined = owner_join(parent, satellite.withColumnRenamed(end, "_opt_end"), hub_key, how="left")
    return joined.filter(F.col("_opt_end").isNull()).drop("_opt_end")


@dataclass(frozen=True)
class Step:
    """One step of a vault walk: join ``table`` on ``on`` (and the owner, unless not).

    ``current_only`` keeps the table's open versions; ``how="left"`` makes the step
    optional, and ``filter_after`` then applies the current filter after the join,
    which drops a parent whose matches are all closed.
    """

    table: DataFrame
    on: str | tuple[str, ...]
    how: str = "inner"
    match_owner: bool = True
    current_only: bool = True
    filter_after: bool = False


def vault_walk(start: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Fold satellites and links onto ``start`` step by step.

    Tables arrive projected to the columns needed, so names do not collide; a step's
    end column, when it has one, is used for its current filter and then dropped.
    """
    out = start
    for i, step in enumerate(steps):
        table = step.table
        has_end = END in table.columns and step.current_only
        if has_end and not step.filter_after:
            table = current_rows(table).drop(END)
        elif has_end:
            table = table.withColumnRenamed(END, f"_end_{i}")
        elif END in table.columns:
            table = table.drop(END)
        keys = [step.on] if isinstance(step.on, str) else list(step.on)
        out = owner_join(out, table, keys, how=step.how, match_owner=step.match_owner)
        if has_end and step.filter_after:
            out = out.filter(F.col(f"_end_{i}").isNull()).drop(f"_end_{i}")
    return out


def person_case_condition(profile: DataFrame, link: DataFrame, case: DataFrame,
                          condition: DataFrame) -> DataFrame:
    """Walk person -> link -> case -> condition over current versions, matching the owner.

    One row per matching combination of a current profile, a link row, a current
    case and a current condition, all four under the same owner; repeats kept.
    Satellites arrive projected to the columns the caller needs.
    """
    return vault_walk(link, [Step(profile, "h_person_sid"),
                             Step(case, "h_person_condition_sid"),
                             Step(condition, "h_condition_sid")])


def vault_traverse(profile: DataFrame, link: DataFrame, case: DataFrame,
                   condition: DataFrame) -> DataFrame:
    """Person, case and condition natural ids of every current person-case-condition row."""
    return person_case_condition(
        profile.select("h_person_sid", OWNER, END, "record_source_person_id"),
        link.select("h_person_sid", "h_person_condition_sid", "h_condition_sid", OWNER),
        case.select("h_person_condition_sid", OWNER, END, "record_source_person_condition_id"),
        condition.select("h_condition_sid", OWNER, END, "record_source_condition_id"),
    ).select("record_source_person_id", "record_source_person_condition_id",
             "record_source_condition_id", OWNER)


def weighted_versions(df: DataFrame, keys: list[str], cols: list[str], weight: str) -> DataFrame:
    """Current rows collapsed to one row per (keys, cols) with their count in ``weight``.

    Joining these instead of the rows counts a join product without building it:
    the product's rows for a value are the product of the weights.
    """
    return current_rows(df).groupBy(*keys, *cols).agg(F.count("*").alias(weight))


def optional_versions(df: DataFrame, keys: list[str], cols: list[str], weight: str,
                      filter_after: bool = False) -> DataFrame:
    """`weighted_versions` for a left join, where a parent without a match keeps its row.

    With ``filter_after``, the current filter acts as if applied after the join: a key that has only
    closed versions gets a row of weight 0, so that its parent, multiplied by it, drops out.
    """
    if not filter_after:
        return weighted_versions(df, keys, cols, weight)
    current = F.col(END).isNull()
    return df.groupBy(*keys, *[F.when(current, F.col(c)).alias(c) for c in cols]).agg(F.count_if(current).alias(weight))


def weight_product(*weights: str) -> Column:
    """Rows that a chain of joins gives; a left join without a match counts as one."""
    return reduce(lambda a, b: a * b, [F.coalesce(F.col(w), F.lit(1)) for w in weights])


def orphan_links(link: DataFrame, sides: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per owner: link rows, and link rows whose hub key has no satellite row under that owner.

    ``sides`` maps an output column (``no_person`` ...) to a satellite and the hub key
    it shares with the link. Each side stacks the link's keys with the satellite's
    keys and aggregates per (hub key, owner): partial aggregation collapses a hot
    key before the shuffle and no row-level join is needed. Only the per-owner
    results, one row per owner, are joined.
    """
    out = link.groupBy(OWNER).agg(F.count("*").alias("link_rows"))
    for name, (sat, hub) in sides.items():
        stacked = (link.select(hub, OWNER, F.lit(1).alias("_link"))
                   .unionByName(sat.select(hub, OWNER, F.lit(0).alias("_link"))))
        per_key = stacked.groupBy(hub, OWNER).agg(
            F.sum("_link").alias("_links"), F.min("_link").alias("_no_sat"))
        per_owner = per_key.groupBy(OWNER).agg(
            F.coalesce(F.sum(F.when(F.col("_no_sat") == 1, F.col("_links"))), F.lit(0))
             .cast("bigint").alias(name))
        out = out.join(per_owner, OWNER, "left")
    return out.select(OWNER, "link_rows",
                      *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in sides])


def unlinked_keys(satellite: DataFrame, link: DataFrame, hub_key: str,
                  table_name: str) -> DataFrame:
    """Current satellite entities (hub key and owner) that no link row references.

    The reverse of ``orphan_links``: the satellite's keys and the link's keys are
    stacked and aggregated per (hub key, owner), so no row-level join is needed.
    Output: table_name, hub_key (the key's value), record_owner and the entity's
    current rows.
    """
    stacked = (current_rows(satellite).select(hub_key, OWNER, F.lit(1).alias("_sat"))
               .unionByName(link.select(hub_key, OWNER, F.lit(0).alias("_sat"))))
    per_key = stacked.groupBy(hub_key, OWNER).agg(F.sum("_sat").alias("current_rows"),
                                                  F.min("_sat").alias("_unlinked"))
    return (per_key.filter((F.col("_unlinked") == 1))
                   .select(F.lit(table_name).alias("table_name"),
                           F.col(hub_key).alias("hub_key"), OWNER,
                           F.col("current_rows").cast("bigint").alias("current_rows")))


def misowned_rows(rows: DataFrame, owners_of: DataFrame, hub_key: str,
                  table_name: str) -> DataFrame:
    """Rows whose hub key is held by some owner in ``owners_of``, but not by theirs.

    Such a row was most likely loaded under the wrong owning unit. Both sides are
    reduced to one row per key before the join (rows per (hub key, owner) with a
    count; owners per hub key, a handful), so a hot key joins one row to one row.
    Output: table_name, the hub key, record_owner, the holding owners (sorted) and
    the number of rows.
    """
    holders = owners_of.groupBy(hub_key).agg(
        F.sort_array(F.collect_set(OWNER)).alias("holding_owners"))
    grouped = rows.groupBy(hub_key, OWNER).agg(F.count("*").alias("row_cnt"))
    joined = grouped.join(holders, hub_key)
    return (joined.filter(~F.array_contains("holding_owners", F.col(OWNER)))
                  .select(F.lit(table_name).alias("table_name"), hub_key, OWNER,
                          "holding_owners", "row_cnt"))
