"""Source-to-vault reconciliation cases.

Each case builds a source result S from the operational replica and a target
result T from current vault versions, with the same column names, so the
reconciliation operators can compare them. Vault sides that walk several tables
arrive pre-aggregated with a weight column (rows the value stands for): the
product of the joined satellites' weights is the number of rows the plain join
would have produced, so a heavily repeated entity costs one row, not a product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import gender_label
from ..functions.time import in_window, window_bounds
from ..operators.vault import OWNER, current_rows, provenance_scope
from ..sources.warehouse import Warehouse

# Condition ids owned by the outbreak unit (the "large" cohort), as the case system lists them.
LARGE_COHORT_IDS = (41, 44, 75, 96, 95, 97, 121, 176, 177, 178, 216, 179, 180, 181, 182,
                    86, 87, 89, 85, 88, 90, 91, 93)
# Condition ids owned by the environmental health unit (the "small" cohort).
SMALL_COHORT_IDS = (115, 129)
COHORTS = ("large", "small", "rest")

CASE_SOURCE = "epitrax"       # feeding system of the case replica
CASE_OWNER = "CDB"            # owning unit of case-system persons
NAMED_CONDITION = "COVID-19"  # condition the named-condition case follows
WINDOW_AS_OF = dt.date(2026, 12, 31)

WEIGHT = "_w"
PERSON_COLS = ("record_source_person_id", "first_name", "last_name", "birth_date", "death_date")


@dataclass(frozen=True)
class ReconCase:
    """A named pair of result builders; ``*_weight`` names a side's weight column."""

    name: str
    build: Callable[[Warehouse], tuple[DataFrame, DataFrame]]
    source_weight: str | None = None
    target_weight: str | None = None
    keys: tuple[str, ...] | None = None
    source: str = CASE_SOURCE
    notes: str = ""
    # Cases sharing ``shared`` are reconciled together: it builds both sides for all
    # of them with a ``tag`` column, and this case keeps the rows tagged ``tag_value``.
    shared: Callable[[Warehouse], tuple[DataFrame, DataFrame]] | None = None
    tag: str | None = None
    tag_value: str | None = None


# ------------------------------------------------------------------ persons

def person_source(wh: Warehouse, convert_death: bool = True) -> DataFrame:
    """Replica persons as the vault names their columns; the death time becomes a date."""
    p = wh.table("src_person")
    death = F.to_date("date_of_death") if convert_death else F.col("date_of_death")
    columns = {"id": F.col("id").alias("record_source_person_id"), "first_name": F.col("first_name"),
               "last_name": F.col("last_name"), "birth_date": F.col("birth_date"),
               "date_of_death": death.alias("death_date")}
    # A column that the stored table lacks is left out, for the type check to report.
    return p.select(*[column for name, column in columns.items() if name in p.columns])


def person_target(wh: Warehouse) -> DataFrame:
    """Current case-system persons of the owning unit, as the same five columns."""
    prof = provenance_scope(current_rows(wh.table("sat_person_profile")), CASE_SOURCE, CASE_OWNER)
    return prof.select(*[c for c in PERSON_COLS if c in prof.columns])


def person_pair(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    return person_source(wh), person_target(wh)


def person_type_pair(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The person pair as first written: death time unconverted, birth country on the target."""
    target = wh.table("sat_person_profile")
    return person_source(wh, convert_death=False), target.select(
        *[c for c in (*PERSON_COLS, "birth_country") if c in target.columns])


def windowed_person_pair(wh: Warehouse, as_of: dt.date = WINDOW_AS_OF, days: int = 30,
                         enabled: bool = True) -> tuple[DataFrame, DataFrame]:
    """Persons created, and current vault persons loaded, within the look-back window."""
    bounds = window_bounds(as_of, days, enabled)
    src = wh.table("src_person").filter(in_window("created_at", bounds))
    prof = provenance_scope(current_rows(wh.table("sat_person_profile")), CASE_SOURCE, CASE_OWNER)
    return (src.select(F.col("id").alias("record_source_person_id")),
            prof.filter(in_window("load_dt", bounds)).select("record_source_person_id"))


# ------------------------------------------------------------------ cohorts

def attribute_cohort(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Persons coded F in the replica against current vault profiles labelled Female."""
    src = (wh.table("src_person").filter(F.col("current_gender") == "F")
             .select(F.col("id").alias("record_source_person_id"),
                     gender_label("current_gender").alias("current_gender")))
    prof = current_rows(wh.table("sat_person_profile"))
    tgt = (prof.filter((F.col("record_source") == CASE_SOURCE)
                       & (F.col("current_gender") == "Female"))
               .select("record_source_person_id", "current_gender"))
    return src, tgt


def addresses(wh: Warehouse, bounds: tuple[dt.date, dt.date] | None = None
              ) -> tuple[DataFrame, DataFrame]:
    """Person-address pairs of the replica against distinct current vault pairs.

    The vault side joins profile and address versions on hub key and owner. Both
    sides are reduced to distinct (hub key, owner, natural id) before the join:
    the pairs are made distinct anyway, and a person with many versions would
    otherwise multiply. With ``bounds``, the source keeps addresses created in the
    window and the vault keeps pairs whose two versions were both loaded in it.
    """
    person = wh.table("src_person").select(F.col("id").alias("person_id"))
    addr = wh.table("src_person_address")
    if bounds is not None:
        addr = addr.filter(in_window("created_at", bounds))
    src = addr.select("person_id", F.col("id").alias("record_source_person_address_id")).join(
        person, "person_id").select(F.col("person_id").alias("record_source_person_id"),
                                    "record_source_person_address_id")
    prof = provenance_scope(current_rows(wh.table("sat_person_profile")), CASE_SOURCE)
    sat_addr = current_rows(wh.table("sat_person_address"))
    if bounds is not None:
        prof = prof.filter(in_window("load_dt", bounds))
        sat_addr = sat_addr.filter(in_window("load_dt", bounds))
    p = prof.select("h_person_sid", OWNER, "record_source_person_id").distinct()
    a = sat_addr.select("h_person_sid", OWNER, "record_source_person_address_id").distinct()
    tgt = (p.join(a, ["h_person_sid", OWNER])
            .select("record_source_person_id", "record_source_person_address_id").distinct())
    return src, tgt


def cohort_of(condition_id: Column) -> Column:
    """Cohort of a condition id; NULL ids belong to none."""
    return (F.when(condition_id.isNull(), F.lit(None).cast("string"))
             .when(condition_id.isin(*LARGE_COHORT_IDS), F.lit("large"))
             .when(condition_id.isin(*SMALL_COHORT_IDS), F.lit("small"))
             .otherwise(F.lit("rest")))


def _source_case_rows(wh: Warehouse, person_cols: tuple[str, ...] = (),
                      condition_filter: Column | None = None) -> DataFrame:
    """One row per replica person, case and condition combination."""
    p = wh.table("src_person").select(F.col("id").alias("person_id"), *person_cols)
    pc = wh.table("src_person_condition")
    c = wh.table("src_condition")
    if condition_filter is not None:
        c = c.filter(condition_filter)
    c = c.select(F.col("id").alias("condition_id"),
                                         F.col("name").alias("_condition_name"),
                                         F.col("cdc_code").alias("_cdc_code"))
    return pc.join(c, "condition_id").join(p, "person_id")


def _weighted_walk(wh: Warehouse, person_cols: list[str], case_cols: list[str],
                   condition_cols: list[str], owner: str | None = None,
                   condition_filter: Column | None = None) -> DataFrame:
    """Current person -> link -> case -> condition, matching the owner at every step.

    Each satellite is collapsed to one row per (hub key, owner, needed columns)
    with its row count; the output's ``_w`` is the product of the counts, the
    number of rows the plain four-way join gives for that combination.
    """
    def collapse(table: str, hub: str, cols: list[str], name: str, extra: Column | None = None):
        df = current_rows(wh.table(table))
        if owner is not None:
            df = df.filter(F.col(OWNER) == owner)
        if extra is not None:
            df = df.filter(extra)
        return df.groupBy(hub, OWNER, *cols).agg(F.count("*").alias(name))

    link = wh.table("link_person_condition").select(
        "h_person_sid", "h_person_condition_sid", "h_condition_sid", OWNER)
    if owner is not None:
        link = link.filter(F.col(OWNER) == owner)
    cond = collapse("sat_condition", "h_condition_sid", condition_cols, "_wd", condition_filter)
    case = collapse("sat_person_condition", "h_person_condition_sid", case_cols, "_wc")
    person = collapse("sat_person_profile", "h_person_sid", person_cols, "_wp")
    walked = (link.join(cond, ["h_condition_sid", OWNER])
                  .join(case, ["h_person_condition_sid", OWNER])
                  .join(person, ["h_person_sid", OWNER]))
    return walked.withColumn(WEIGHT, F.col("_wd") * F.col("_wc") * F.col("_wp"))


def in_cohort(condition_id: Column, cohort: str) -> Column:
    """A plain IN / NOT IN predicate for one cohort, which Parquet scans can push down."""
    if cohort == "large":
        return condition_id.isin(*LARGE_COHORT_IDS)
    if cohort == "small":
        return condition_id.isin(*SMALL_COHORT_IDS)
    return condition_id.isNotNull() & ~condition_id.isin(*LARGE_COHORT_IDS, *SMALL_COHORT_IDS)


def condition_cohorts(wh: Warehouse, cohort: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Person ids per case on both sides, tagged by condition cohort (or of one cohort)."""
    src = _source_case_rows(wh, condition_filter=(in_cohort(F.col("id"), cohort)
                                                  if cohort else None))
    src = src.select(cohort_of(F.col("condition_id")).alias("cohort"),
                     F.col("person_id").alias("record_source_person_id"))
    pick = in_cohort(F.col("record_source_condition_id"), cohort) if cohort else None
    walked = _weighted_walk(wh, ["record_source_person_id"], [], ["record_source_condition_id"],
                            condition_filter=pick)
    tgt = walked.select(cohort_of(F.col("record_source_condition_id")).alias("cohort"),
                        "record_source_person_id", WEIGHT).filter(F.col("cohort").isNotNull())
    return src, tgt


def condition_cohort(cohort: str) -> Callable[[Warehouse], tuple[DataFrame, DataFrame]]:
    """The pair of one cohort: person ids per case on the source, weighted on the vault."""
    def build(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
        src, tgt = condition_cohorts(wh, cohort)
        return src.drop("cohort"), tgt.drop("cohort")
    return build


NAMED_COLS = ("first_name", "last_name", "birth_gender", "birth_date", "condition_name",
              "cdc_code", "date_diagnosed", "outbreak_name", "outbreak_associated")


def named_condition(wh: Warehouse, name: str = NAMED_CONDITION) -> tuple[DataFrame, DataFrame]:
    """Person and case attributes of every case of one named condition, owner CDB in the vault."""
    person_cols = ("first_name", "last_name", "birth_gender", "birth_date")
    src = (_source_case_rows(wh, person_cols).filter(F.col("_condition_name") == name)
           .select("first_name", "last_name", gender_label("birth_gender").alias("birth_gender"),
                   "birth_date", F.col("_condition_name").alias("condition_name"),
                   F.col("_cdc_code").alias("cdc_code"), "date_diagnosed", "outbreak_name",
                   "outbreak_associated"))
    walked = _weighted_walk(
        wh, ["first_name", "last_name", "birth_gender", "birth_date"],
        ["condition_name", "date_diagnosed", "outbreak_name", "outbreak_associated"],
        ["cdc_code"], owner=CASE_OWNER,
        condition_filter=F.col("condition_name") == name)
    return src, walked.select(*NAMED_COLS, WEIGHT)


DIMENSION_COLS = ("record_source_condition_id", "condition_name", "cdc_code", "contact_lead_in",
                  "active", "condition_code", "mdro")


def condition_dimension(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Conditions that have a coordinator against current case-system condition versions."""
    src = (wh.table("src_condition").filter(F.col("coordinator_id").isNotNull())
             .select(F.col("id").alias("record_source_condition_id"),
                     F.col("name").alias("condition_name"), "cdc_code", "contact_lead_in",
                     "active", F.col("code").alias("condition_code"), "mdro"))
    tgt = (provenance_scope(current_rows(wh.table("sat_condition")), CASE_SOURCE)
           .select(*DIMENSION_COLS))
    return src, tgt


def addresses_windowed(wh: Warehouse, as_of: dt.date = WINDOW_AS_OF, days: int = 30):
    return addresses(wh, window_bounds(as_of, days))


# The cases a reconciliation run executes, in report order.
CASES: tuple[ReconCase, ...] = (
    ReconCase("case_attribute_cohort", attribute_cohort, keys=("record_source_person_id",),
              notes="Source codes recoded to the vault's gender labels."),
    ReconCase("case_addresses", addresses,
              keys=("record_source_person_id", "record_source_person_address_id"),
              notes="Vault pairs made distinct; source pairs kept as they are."),
    ReconCase("case_addresses_windowed", addresses_windowed,
              keys=("record_source_person_id", "record_source_person_address_id"),
              notes="Source by creation date, vault by both load dates."),
    ReconCase("case_conditions_large", condition_cohort("large"), target_weight=WEIGHT,
              shared=condition_cohorts, tag="cohort", tag_value="large"),
    ReconCase("case_conditions_small", condition_cohort("small"), target_weight=WEIGHT,
              shared=condition_cohorts, tag="cohort", tag_value="small"),
    ReconCase("case_conditions_rest", condition_cohort("rest"), target_weight=WEIGHT,
              shared=condition_cohorts, tag="cohort", tag_value="rest"),
    ReconCase("case_named_condition", named_condition, target_weight=WEIGHT,
              notes="Birth gender recoded on the source side."),
    ReconCase("case_condition_dimension", condition_dimension,
              keys=("record_source_condition_id",)),
)
