"""Declared schemas of the warehouse tables the checks read.

Reading with a declared schema keeps a job's plan stable when a file's inferred
types drift, and lets Spark skip schema inference on wide folders.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

L, S, D, T, B = LongType(), StringType(), DateType(), TimestampNTZType(), BooleanType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


# Columns every satellite carries after its own attributes.
SATELLITE_TAIL = (("record_owner", S), ("record_source", S), ("effective_start_dt", T),
                  ("effective_end_dt", T), ("load_dt", T), ("hash_id", S))

SCHEMAS: dict[str, StructType] = {
    # operational replicas
    "src_person": _schema(("id", L), ("first_name", S), ("last_name", S), ("birth_gender", S),
                          ("current_gender", S), ("birth_date", D), ("date_of_death", T),
                          ("country_of_birth", S), ("created_at", T), ("updated_at", T)),
    "src_person_address": _schema(("id", L), ("person_id", L), ("address_line", S), ("city", S),
                                  ("postal_code", S), ("county", S), ("created_at", T),
                                  ("updated_at", T)),
    "src_person_condition": _schema(("id", L), ("person_id", L), ("condition_id", L),
                                    ("outbreak_id", L), ("outbreak_name", S),
                                    ("date_diagnosed", D), ("outbreak_associated", S),
                                    ("created_at", T), ("updated_at", T)),
    "src_condition": _schema(("id", L), ("name", S), ("cdc_code", S), ("coordinator_id", L),
                             ("contact_lead_in", S), ("place_lead_in", S),
                             ("treatment_lead_in", S), ("active", B), ("code", S), ("mdro", B)),
    # vault satellites and link
    "sat_person_profile": _schema(("h_person_sid", S), ("record_source_person_id", L),
                                  ("current_gender", S), ("birth_gender", S), ("first_name", S),
                                  ("last_name", S), ("birth_date", D), ("death_date", D),
                                  ("birth_country", S), *SATELLITE_TAIL),
    "sat_person_address": _schema(("h_person_sid", S), ("record_source_person_address_id", L),
                                  ("address_line", S), ("city", S), ("postal_code", S),
                                  ("county", S), *SATELLITE_TAIL),
    "sat_person_condition": _schema(("h_person_condition_sid", S),
                                    ("record_source_person_condition_id", L),
                                    ("condition_name", S), ("date_diagnosed", D),
                                    ("outbreak_name", S), ("outbreak_associated", S),
                                    *SATELLITE_TAIL),
    "sat_condition": _schema(("h_condition_sid", S), ("record_source_condition_id", L),
                             ("condition_name", S), ("cdc_code", S), ("contact_lead_in", S),
                             ("active", B), ("condition_code", S), ("mdro", B), *SATELLITE_TAIL),
    "link_person_condition": _schema(("h_person_sid", S), ("h_person_condition_sid", S),
                                     ("h_condition_sid", S), ("record_owner", S),
                                     ("record_source", S), ("load_dt", T), ("hash_id", S)),
    # catalog snapshots, one set of rows per environment
    "catalog_columns": _schema(("env", S), ("table_catalog", S), ("table_schema", S),
                               ("table_name", S), ("column_name", S), ("ordinal_position", L),
                               ("is_nullable", S), ("data_type", S)),
    "catalog_key_usage": _schema(("env", S), ("constraint_catalog", S), ("constraint_schema", S),
                                 ("constraint_name", S), ("constraint_type", S),
                                 ("table_name", S), ("column_name", S), ("ordinal_position", L),
                                 ("position_in_unique_constraint", L)),
    "catalog_views": _schema(("env", S), ("table_catalog", S), ("table_schema", S),
                             ("table_name", S), ("view_definition", S)),
}

SOURCE_TABLES = ("src_person", "src_person_address", "src_person_condition", "src_condition")
CATALOG_TABLES = ("catalog_columns", "catalog_key_usage", "catalog_views")
