"""A small warehouse with vaccination, facility-visit and lab tables, made up for the tests.

The base tables are copies of the odd-rows tables; the extra tables are generated
from their ids and hub keys with a fixed seed, planting closed versions, wrong
owners, repeated rows, NULL codes and labs without tests.
"""

from __future__ import annotations

import datetime as dt
import random
import shutil
from pathlib import Path

BASE = ("src_person", "src_person_condition", "src_condition", "sat_person_profile",
        "sat_person_condition", "sat_condition", "link_person_condition")
OWNERS = ("CDB", "Immunization Branch", "OSHV")
DAY = dt.date(2024, 1, 1)
END = dt.datetime(2024, 6, 1)


def _write(spark, folder: Path, name: str, rows, ddl: str) -> None:
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(
        str(folder / f"{name}.parquet.tmp"))
    part = next((folder / f"{name}.parquet.tmp").glob("part-*.parquet"))
    shutil.copy(part, folder / f"{name}.parquet")


def build(spark, odd_dir: str, folder: Path, seed: int = 11) -> str:
    rnd = random.Random(seed)
    folder.mkdir(parents=True, exist_ok=True)
    for name in BASE:
        shutil.copy(Path(odd_dir) / f"{name}.parquet", folder / f"{name}.parquet")

    persons = [r.id for r in spark.read.parquet(str(folder / "src_person.parquet"))
               .select("id").collect()]
    cases = [r.id for r in spark.read.parquet(str(folder / "src_person_condition.parquet"))
             .select("id").collect()]
    profiles = [(r.h_person_sid, r.record_owner) for r in
                spark.read.parquet(str(folder / "sat_person_profile.parquet"))
                .select("h_person_sid", "record_owner").distinct().collect()]
    vault_cases = [(r.h_person_condition_sid, r.record_owner) for r in
                   spark.read.parquet(str(folder / "sat_person_condition.parquet"))
                   .select("h_person_condition_sid", "record_owner").distinct().collect()]

    def maybe(value, p=0.1):
        return None if rnd.random() < p else value

    def end():
        return END if rnd.random() < 0.2 else None

    def owner(o):
        return rnd.choice(OWNERS) if rnd.random() < 0.1 else o

    # immunization replica and vault vaccinations
    core = rnd.sample(persons, len(persons) // 2) + [None]
    _write(spark, folder, "src_patients_core", [(p,) for p in core], "patient_id bigint")
    shots = [(rnd.choice(core), DAY + dt.timedelta(days=rnd.randint(0, 30)),
              maybe(rnd.choice([8, 8, 3]))) for _ in range(300)]
    _write(spark, folder, "src_patient_vaccinations", shots + shots[:20],
           "patient_id bigint, vaccination_date date, vaccination_code_id bigint")
    vacc_rows, link_rows = [], []
    for i, (sid, own) in enumerate(rnd.sample(profiles, min(len(profiles), 400))):
        h = f"v{i}"
        o = owner(own)
        vacc_rows.append((h, o, rnd.choice(["ciis", "epitrax"]), end(), maybe(rnd.choice([8, 3])),
                          DAY + dt.timedelta(days=rnd.randint(0, 30)), maybe(rnd.randint(1, 3)),
                          maybe(f"L{rnd.randint(1, 5)}"), maybe("N1"), f"R{i}", maybe(DAY),
                          maybe(rnd.choice(["COVID", "FLU"]))))
        link_rows.append((sid, h, own, rnd.choice(["epitrax", "epitrax", "ciis"])))
    vacc_rows += vacc_rows[:15]
    _write(spark, folder, "sat_vaccination", vacc_rows,
           "h_vaccination_sid string, record_owner string, record_source string, "
           "effective_end_dt timestamp_ntz, cvx_code bigint, vaccination_date date, "
           "dosage_number bigint, lot_number string, ndc_number string, "
           "vaccination_record_identifier string, vaccination_expiration_dt date, cvx_desc string")
    _write(spark, folder, "link_person_vaccination", link_rows + link_rows[:10],
           "h_person_sid string, h_vaccination_sid string, record_owner string, "
           "record_source string")
    _write(spark, folder, "src_vaccine", [(1, "COVID"), (2, "FLU"), (3, None)],
           "id bigint, code string")
    _write(spark, folder, "src_person_vaccine",
           [(i, rnd.choice(persons + [None]), maybe(rnd.choice([1, 2, 3, 9])),
             DAY + dt.timedelta(days=rnd.randint(0, 30)), maybe(rnd.randint(1, 3)),
             maybe(f"L{rnd.randint(1, 5)}"), maybe("N1"), f"R{i}", maybe(DAY))
            for i in range(300)],
           "id bigint, person_id bigint, vaccine_id bigint, administered_date date, "
           "dose_number bigint, lot_number string, national_drug_code string, "
           "vaccination_record_identifier string, expiration_date date")

    # facility visits
    _write(spark, folder, "src_person_facility", [(i,) for i in range(0, 200, 2)], "id bigint")
    _write(spark, folder, "src_person_condition_person_facility",
           [(rnd.choice(cases), rnd.randint(0, 200)) for _ in range(600)],
           "person_condition_id bigint, person_facility_id bigint")
    fv_links, fv_sats = [], []
    for i, (hpc, own) in enumerate(rnd.sample(vault_cases, min(len(vault_cases), 600))):
        h = f"fv{i % 450}"
        fv_links.append((hpc, h, owner(own)))
        fv_sats.append((h, own, end()))
    _write(spark, folder, "link_person_condition_facility_visit", fv_links,
           "h_person_condition_sid string, h_facility_visit_sid string, record_owner string")
    _write(spark, folder, "sat_facility_visit", fv_sats + fv_sats[:20],
           "h_facility_visit_sid string, record_owner string, effective_end_dt timestamp_ntz")

    # labs
    _write(spark, folder, "src_provider", [(i, maybe(f"Dr{i}")) for i in range(10)],
           "id bigint, first_name string")
    _write(spark, folder, "src_lab",
           [(i, maybe(DAY), maybe(rnd.randint(0, 12)), rnd.choice(persons + [None]))
            for i in range(250)],
           "id bigint, collection_date date, provider_id bigint, person_id bigint")
    tests = [(i, rnd.randint(0, 260), maybe(f"{rnd.randint(1, 4)}-1"), maybe(rnd.randint(0, 3)))
             for i in range(400)]  # some labs get no test at all
    _write(spark, folder, "src_lab_test", tests,
           "id bigint, lab_id bigint, loinc_code string, test_status_id bigint")
    _write(spark, folder, "src_lab_test_result",
           [(t[0], rnd.choice(["pos", "neg", None])) for t in tests if rnd.random() < 0.8],
           "lab_test_id bigint, test_result string")
    _write(spark, folder, "src_lab_test_status", [(0, "F"), (1, "P"), (2, None)],
           "id bigint, code string")
    _write(spark, folder, "src_person_condition_lab",
           [(rnd.choice(cases + [None]), rnd.randint(0, 260)) for _ in range(300)],
           "person_condition_id bigint, lab_id bigint")
    lab_links, labs, lab_tests, lab_test_links, person_labs, specimens = [], [], [], [], [], []
    for i, (hpc, own) in enumerate(rnd.sample(vault_cases, min(len(vault_cases), 300))):
        h = f"lab{i % 220}"
        lab_links.append((hpc, h, owner(own)))
        labs.append((h, owner(own), end(), i, maybe(DAY), maybe(f"Dr{i % 10}")))
        for j in range(rnd.randint(0, 2)):
            ht = f"t{i}_{j}"
            lab_test_links.append((h, ht, owner(own)))
            lab_tests.append((ht, own, end(), i * 10 + j, maybe("1-1"), maybe("pos"), maybe("F")))
    for i, (sid, own) in enumerate(rnd.sample(profiles, min(len(profiles), 300))):
        h = f"lab{i % 220}"
        person_labs.append((sid, h, rnd.choice([f"t{i}_0", f"t{i}_1", "t_missing"])))
        specimens.append((h, end(), i, maybe(DAY), maybe(f"Dr{i % 10}")))
    _write(spark, folder, "link_person_condition_lab", lab_links,
           "h_person_condition_sid string, h_lab_sid string, record_owner string")
    _write(spark, folder, "sat_lab", labs + labs[:10],
           "h_lab_sid string, record_owner string, effective_end_dt timestamp_ntz, "
           "record_source_lab_id bigint, collection_date date, provider_first_name string")
    _write(spark, folder, "link_lab_test", lab_test_links,
           "h_lab_sid string, h_labtest_sid string, record_owner string")
    _write(spark, folder, "sat_lab_test", lab_tests + lab_tests[:10],
           "h_labtest_sid string, record_owner string, effective_end_dt timestamp_ntz, "
           "record_source_labtest_id bigint, loinc_code string, test_result string, "
           "test_status string")
    _write(spark, folder, "link_person_lab", person_labs,
           "h_person_sid string, h_lab_sid string, h_labtest_sid string")
    _write(spark, folder, "sat_lab_specimen", specimens + specimens[:10],
           "h_lab_sid string, effective_end_dt timestamp_ntz, record_source_lab_id bigint, "
           "collection_date date, provider_first_name string")
    return str(folder)
