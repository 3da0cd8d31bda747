"""Reconciliation reports: the person pair's metrics and the vault reconciliation cases."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import window_bounds
from ..operators import reconcile as R
from ..operators.row_pairs import pair_rows
from ..plans import cases as C
from ..sources.warehouse import Warehouse

PERSON_KEY = "record_source_person_id"


def _as_stored(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """The warehouse with the columns and types its files have, not the declared ones."""
    return dataclasses.replace(Warehouse.open(spark, warehouse_dir), schemas={})


def recon_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every metric of replica persons against current case-system vault persons, in one row."""
    s, t = C.person_pair(_as_stored(spark, warehouse_dir))
    return R.recon_summary(s, t)


def recon_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Row counts, their difference and the completion percentage of the person pair."""
    s, t = C.person_pair(Warehouse.open(spark, warehouse_dir))
    return R.recon_counts(s, t)


def recon_types(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Columns of the person pair whose types differ or that exist on one side only."""
    s, t = C.person_type_pair(_as_stored(spark, warehouse_dir))
    return R.recon_types(s, t)


def recon_rows_multiset(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Person rows whose number of occurrences differs between replica and vault."""
    s, t = C.person_pair(Warehouse.open(spark, warehouse_dir))
    return R.recon_rows_multiset(s, t)


def recon_rows_positional(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Person rows that differ from the vault row at the same sorted position."""
    s, t = C.person_pair(Warehouse.open(spark, warehouse_dir))
    return R.recon_rows_positional(s, t, list(C.PERSON_COLS))


def recon_rows_keyed(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Person ids that are missing, extra, duplicated or changed, with the changed columns."""
    s, t = C.person_pair(Warehouse.open(spark, warehouse_dir))
    return R.recon_rows_keyed(s, t, PERSON_KEY)


def recon_key_status_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Number of person ids in each reconciliation status."""
    s, t = C.person_pair(Warehouse.open(spark, warehouse_dir))
    return R.recon_key_status_counts(s, t, PERSON_KEY)


def recon_changed_columns(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per person column, the number of changed ids that differ in it."""
    s, t = C.person_pair(Warehouse.open(spark, warehouse_dir))
    return R.recon_changed_columns(s, t, PERSON_KEY)


def recon_windowed(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Counts of persons created, against current vault persons loaded, in the last 30 days."""
    wh = Warehouse.open(spark, warehouse_dir)
    s, t = C.windowed_person_pair(wh)
    lo, hi = window_bounds(C.WINDOW_AS_OF, 30)
    return R.recon_counts(s, t).select(F.lit(lo).alias("window_start"),
                                       F.lit(hi).alias("window_end"), "*")


def _keyed_case(spark, warehouse_dir, build, keys, with_changed: bool) -> DataFrame:
    s, t = build(Warehouse.open(spark, warehouse_dir))
    out = R.recon_rows_keyed(s, t, list(keys))
    cols = [*keys, "status"] + (["changed_columns"] if with_changed else []) + ["source_n",
                                                                                 "target_n"]
    return out.select(*cols)


def case_attribute_cohort(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Persons coded F in the replica against current vault profiles labelled Female, by id."""
    return _keyed_case(spark, warehouse_dir, C.attribute_cohort, [PERSON_KEY], False)


def case_addresses(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Replica person-address pairs against distinct current vault pairs."""
    keys = [PERSON_KEY, "record_source_person_address_id"]
    return _keyed_case(spark, warehouse_dir, C.addresses, keys, False)


def case_addresses_windowed(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Person-address pairs of the last 30 days on both sides."""
    keys = [PERSON_KEY, "record_source_person_address_id"]
    return _keyed_case(spark, warehouse_dir, C.addresses_windowed, keys, False)


def case_condition_dimension(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Conditions with a coordinator against current vault conditions, naming changed attributes."""
    return _keyed_case(spark, warehouse_dir, C.condition_dimension,
                       ["record_source_condition_id"], True)


def _cohort_case(spark, warehouse_dir, cohort: str) -> DataFrame:
    s, t = C.condition_cohort(cohort)(Warehouse.open(spark, warehouse_dir))
    return R.recon_rows_multiset(s, t, [PERSON_KEY], target_weight=C.WEIGHT)


def case_conditions_large(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Persons with cases of the outbreak unit's conditions: replica against the vault walk."""
    return _cohort_case(spark, warehouse_dir, "large")


def case_conditions_small(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Persons with cases of the environmental unit's conditions: replica against the vault walk."""
    return _cohort_case(spark, warehouse_dir, "small")


def case_conditions_rest(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Persons with cases of every other condition: replica against the vault walk."""
    return _cohort_case(spark, warehouse_dir, "rest")


def condition_cohort_recon(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The three condition cohorts side by side, from one pass over each side."""
    s, t = C.condition_cohorts(Warehouse.open(spark, warehouse_dir))
    counts = R.occurrence_counts(s, t, ["cohort", PERSON_KEY], target_weight=C.WEIGHT)
    src_n, tgt_n = F.col(R.SOURCE_N), F.col(R.TARGET_N)
    metrics = (("source_cnt", src_n), ("target_cnt", tgt_n),
               ("source_only_cnt", F.greatest(src_n - tgt_n, F.lit(0))),
               ("target_only_cnt", F.greatest(tgt_n - src_n, F.lit(0))))
    # One aggregate row holding every cohort's sums, then one output row per cohort,
    # so an empty cohort still reports zeros.
    totals = counts.agg(*[
        F.coalesce(F.sum(F.when(F.col("cohort") == cohort, value)), F.lit(0)).cast("bigint")
         .alias(f"{cohort}__{name}")
        for cohort in C.COHORTS for name, value in metrics])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(cohort).alias("cohort"),
                 *[F.col(f"{cohort}__{name}").alias(name) for name, _ in metrics])
        for cohort in C.COHORTS])))


def case_named_condition(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Person and case attributes of every COVID-19 case, replica against CDB vault versions."""
    s, t = C.named_condition(Warehouse.open(spark, warehouse_dir))
    return R.recon_rows_multiset(s, t, list(C.NAMED_COLS), target_weight=C.WEIGHT)


def unmatched_row_pairs(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Unmatched rows of COVID-19 cases paired by person, with the columns in which they differ.

    Two rows may be a pair if they agree in two of first name, last name and birth date.
    """
    source, target = C.named_condition(Warehouse.open(spark, warehouse_dir))
    unmatched = R.recon_rows_multiset(source, target, None, None, C.WEIGHT)
    surplus = F.col(R.SOURCE_N) - F.col(R.TARGET_N)
    return pair_rows(unmatched.withColumn("is_source", surplus > 0).withColumn("n", F.abs(surplus)), list(C.NAMED_COLS),
                     ["first_name", "last_name", "birth_date"], least=2)
