"""Reconciliation cases over vaccination, facility-visit and lab tables.

The bundled warehouse lacks these tables, so the cases are not in the default run;
a warehouse that has them passes ``EXTENDED_CASES`` to a reconciliation run. Table
names follow the same convention as the rest: ``src_*`` for replica tables,
``sat_*`` and ``link_*`` for the vault.

Vault walks match ``record_owner`` at every step unless a step opts out, and
filter satellites to current versions before joining; ``filter_after`` reproduces
the original behaviour of filtering after a left join, which drops a parent whose
optional children are all closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.vault import (OWNER, current_rows, optional_versions, provenance_scope, weight_product,
                               weighted_versions)
from ..sources.warehouse import Warehouse
from .cases import (CASE_OWNER, CASE_SOURCE, LARGE_COHORT_IDS, WEIGHT, ReconCase,
                    _source_case_rows, _weighted_walk)

IMMUNIZATION_SOURCE = "ciis"                  # feeding system of the immunization replica
IMMUNIZATION_OWNER = "Immunization Branch"    # its owning unit
VACCINE_CODE = 8                              # vaccine (CVX) code the code case follows


def _collapse(df: DataFrame, keys: list[str], cols: list[str], weight: str) -> DataFrame:
    return df.groupBy(*keys, *cols).agg(F.count("*").alias(weight))


def vaccine_code(wh: Warehouse, code: int = VACCINE_CODE) -> tuple[DataFrame, DataFrame]:
    """Immunization replica persons and dates for one vaccine code, against current vault versions."""
    core = wh.table("src_patients_core").select("patient_id")
    vacc = (wh.table("src_patient_vaccinations")
              .filter(F.col("vaccination_code_id") == code)
              .select("patient_id", "vaccination_date"))
    src = vacc.join(core, "patient_id").select(
        F.col("patient_id").alias("record_source_person_id"), "vaccination_date")
    person = provenance_scope(current_rows(wh.table("sat_person_profile")),
                              IMMUNIZATION_SOURCE, IMMUNIZATION_OWNER)
    person = _collapse(person, ["h_person_sid", OWNER], ["record_source_person_id"], "_wp")
    shots = current_rows(wh.table("sat_vaccination")).filter(F.col("cvx_code") == code)
    shots = _collapse(shots, ["h_vaccination_sid", OWNER], ["vaccination_date"], "_wv")
    link = wh.table("link_person_vaccination").select("h_person_sid", "h_vaccination_sid", OWNER)
    walked = link.join(person, ["h_person_sid", OWNER]).join(shots, ["h_vaccination_sid", OWNER])
    tgt = walked.select("record_source_person_id", "vaccination_date",
                        (F.col("_wp") * F.col("_wv")).alias(WEIGHT))
    return src, tgt


VACCINATION_COLS = ("record_source_person_id", "death_date", "vaccination_date", "dosage_number",
                    "lot_number", "ndc_number", "vaccination_record_identifier",
                    "vaccination_expiration_dt", "cvx_desc")


def vaccinations(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Every case-system vaccination with its person's id and death date, replica against vault."""
    p = wh.table("src_person").select(F.col("id").alias("person_id"),
                                      F.to_date("date_of_death").alias("death_date"))
    v = wh.table("src_vaccine").select(F.col("id").alias("vaccine_id"),
                                       F.col("code").alias("cvx_desc"))
    pv = wh.table("src_person_vaccine")
    src = (pv.join(p, "person_id").join(v, "vaccine_id", "left")
             .select(F.col("person_id").alias("record_source_person_id"), "death_date",
                     F.col("administered_date").alias("vaccination_date"),
                     F.col("dose_number").alias("dosage_number"), "lot_number",
                     F.col("national_drug_code").alias("ndc_number"),
                     "vaccination_record_identifier",
                     F.col("expiration_date").alias("vaccination_expiration_dt"), "cvx_desc"))
    person = provenance_scope(current_rows(wh.table("sat_person_profile")), CASE_SOURCE,
                              CASE_OWNER)
    person = _collapse(person, ["h_person_sid", OWNER], ["record_source_person_id", "death_date"],
                       "_wp")
    shots = provenance_scope(current_rows(wh.table("sat_vaccination")), CASE_SOURCE)
    shot_cols = [c for c in VACCINATION_COLS if c not in ("record_source_person_id", "death_date")]
    shots = _collapse(shots, ["h_vaccination_sid", OWNER], shot_cols, "_wv")
    link = provenance_scope(wh.table("link_person_vaccination"), CASE_SOURCE).select(
        "h_person_sid", "h_vaccination_sid", OWNER)
    walked = link.join(person, ["h_person_sid", OWNER]).join(shots, ["h_vaccination_sid", OWNER])
    return src, walked.select(*VACCINATION_COLS, (F.col("_wp") * F.col("_wv")).alias(WEIGHT))


def facility_visits(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """One person id per facility visit of cases in the outbreak unit's conditions."""
    cases = _source_case_rows(wh, condition_filter=F.col("id").isin(*LARGE_COHORT_IDS))
    pcpf = wh.table("src_person_condition_person_facility").select(
        F.col("person_condition_id").alias("id"), "person_facility_id")
    pf = wh.table("src_person_facility").select(F.col("id").alias("person_facility_id"))
    src = (cases.join(pcpf, "id").join(pf, "person_facility_id")
                .select(F.col("person_id").alias("record_source_person_id")))
    walked = _weighted_walk(wh, ["record_source_person_id"], [], [],
                            condition_filter=F.col("record_source_condition_id")
                            .isin(*LARGE_COHORT_IDS))
    visits = _collapse(current_rows(wh.table("sat_facility_visit")),
                       ["h_facility_visit_sid", OWNER], [], "_wv")
    per_case = (wh.table("link_person_condition_facility_visit")
                  .select("h_person_condition_sid", "h_facility_visit_sid", OWNER)
                  .join(visits, ["h_facility_visit_sid", OWNER])
                  .groupBy("h_person_condition_sid", OWNER).agg(F.sum("_wv").alias("_wf")))
    tgt = walked.join(per_case, ["h_person_condition_sid", OWNER]).select(
        "record_source_person_id", (F.col(WEIGHT) * F.col("_wf")).alias(WEIGHT))
    return src, tgt


LAB_COLS = ("record_source_person_condition_id", "record_source_lab_id", "collection_date",
            "provider_first_name", "record_source_labtest_id", "loinc_code", "test_result",
            "test_status")


def _replica_lab_tests(wh: Warehouse) -> DataFrame:
    """Labs with their optional provider, tests, results and statuses."""
    lab = wh.table("src_lab").select(F.col("id").alias("lab_id"), "collection_date",
                                     "provider_id", *(["person_id"] if "person_id" in
                                                      wh.table("src_lab").columns else []))
    provider = wh.table("src_provider").select(F.col("id").alias("provider_id"),
                                               F.col("first_name").alias("provider_first_name"))
    test = wh.table("src_lab_test").select(F.col("id").alias("lab_test_id"), "lab_id",
                                           "loinc_code", "test_status_id")
    result = wh.table("src_lab_test_result").select("lab_test_id", "test_result")
    status = wh.table("src_lab_test_status").select(F.col("id").alias("test_status_id"),
                                                    F.col("code").alias("test_status"))
    return (lab.join(provider, "provider_id", "left")
               .join(test, "lab_id", "left")
               .join(result, "lab_test_id", "left")
               .join(status, "test_status_id", "left"))


def lab_results(wh: Warehouse, filter_after: bool = True) -> tuple[DataFrame, DataFrame]:
    """Cases with their labs and optional provider, test, result and status."""
    pcl = wh.table("src_person_condition_lab").select(
        F.col("person_condition_id").alias("record_source_person_condition_id"), "lab_id")
    cases = wh.table("src_person_condition").select(
        F.col("id").alias("record_source_person_condition_id"))
    src = (cases.join(pcl, "record_source_person_condition_id")
                .join(_replica_lab_tests(wh), "lab_id")
                .select(F.col("record_source_person_condition_id"),
                        F.col("lab_id").alias("record_source_lab_id"), "collection_date",
                        "provider_first_name",
                        F.col("lab_test_id").alias("record_source_labtest_id"), "loinc_code",
                        "test_result", "test_status"))
    case = weighted_versions(wh.table("sat_person_condition"), ["h_person_condition_sid", OWNER],
                             ["record_source_person_condition_id"], "_wc")
    link = _collapse(wh.table("link_person_condition_lab"), ["h_person_condition_sid", "h_lab_sid", OWNER], [], "_wcl")
    # Tests belong to the lab's own row: a lab without one has none.
    lab = optional_versions(wh.table("sat_lab"), ["h_lab_sid", OWNER], ["record_source_lab_id", "collection_date",
                            "provider_first_name"], "_wl", filter_after).withColumn("_lab", F.col("h_lab_sid"))
    lab_link = _collapse(wh.table("link_lab_test").withColumnRenamed("h_lab_sid", "_lab"), ["_lab", "h_labtest_sid", OWNER], [], "_wlt")
    test = optional_versions(wh.table("sat_lab_test"), ["h_labtest_sid", OWNER], ["record_source_labtest_id", "loinc_code",
                             "test_result", "test_status"], "_wt", filter_after)
    walked = (case.join(link, ["h_person_condition_sid", OWNER])
                  .join(lab, ["h_lab_sid", OWNER], "left")
                  .join(lab_link, ["_lab", OWNER], "left")
                  .join(test, ["h_labtest_sid", OWNER], "left"))
    return src, walked.select(*LAB_COLS, weight_product("_wc", "_wcl", "_wl", "_wlt", "_wt").alias(WEIGHT)).where(F.col(WEIGHT) > 0)


PERSON_LAB_COLS = ("record_source_person_id", "birth_country", "record_source_lab_id",
                   "collection_date", "provider_first_name", "loinc_code", "test_result",
                   "test_status")


def person_labs(wh: Warehouse, filter_after: bool = True) -> tuple[DataFrame, DataFrame]:
    """Each person's labs with optional provider, test, result and status, via a three-way link.

    The person-lab link carries no owner to match; the test satellite is not filtered
    to current versions, as in the original case.
    """
    p = wh.table("src_person").select(F.col("id").alias("person_id"),
                                      F.col("country_of_birth").alias("birth_country"))
    src = (_replica_lab_tests(wh).join(p, "person_id")
           .select(F.col("person_id").alias("record_source_person_id"), "birth_country",
                   F.col("lab_id").alias("record_source_lab_id"), "collection_date",
                   "provider_first_name", "loinc_code", "test_result", "test_status"))
    person = weighted_versions(provenance_scope(wh.table("sat_person_profile"), CASE_SOURCE), ["h_person_sid"],
                               ["record_source_person_id", "birth_country"], "_wp")
    # The link has no owner to narrow it down, so each table is cut to what the one before it reaches.
    link = _collapse(wh.table("link_person_lab").join(person, "h_person_sid", "left_semi"),
                     ["h_person_sid", "h_lab_sid", "h_labtest_sid"], [], "_wpl")
    specimen = optional_versions(wh.table("sat_lab_specimen").join(link, "h_lab_sid", "left_semi"), ["h_lab_sid"],
                                 ["record_source_lab_id", "collection_date", "provider_first_name"], "_ws", filter_after)
    test = _collapse(wh.table("sat_lab_test").join(link, "h_labtest_sid", "left_semi"), ["h_labtest_sid"],
                     ["loinc_code", "test_result", "test_status"], "_wt")
    walked = link.join(person, "h_person_sid").join(specimen, "h_lab_sid", "left").join(test, "h_labtest_sid", "left")
    return src, walked.select(*PERSON_LAB_COLS, weight_product("_wp", "_wpl", "_ws", "_wt").alias(WEIGHT)).where(F.col(WEIGHT) > 0)


EXTENDED_CASES: tuple[ReconCase, ...] = (
    ReconCase("case_vaccine_code", vaccine_code, target_weight=WEIGHT, source="ciis"),
    ReconCase("case_vaccinations", vaccinations, target_weight=WEIGHT,
              notes="Vaccine code text compared as cvx_desc."),
    ReconCase("case_facility_visits", facility_visits, target_weight=WEIGHT),
    ReconCase("case_lab_results", lab_results, target_weight=WEIGHT,
              notes="Labs without tests are kept by the optional joins."),
    ReconCase("case_person_labs", person_labs, target_weight=WEIGHT),
)
