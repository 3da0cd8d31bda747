SELECT 'sat_person_profile' AS table_name, 'h_person_sid' AS column_name, 1::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "h_person_sid" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "h_person_sid" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'record_source_person_id' AS column_name, 2::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_source_person_id" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_source_person_id" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'current_gender' AS column_name, 3::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "current_gender" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "current_gender" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'birth_gender' AS column_name, 4::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "birth_gender" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "birth_gender" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'first_name' AS column_name, 5::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "first_name" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "first_name" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'last_name' AS column_name, 6::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "last_name" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "last_name" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'birth_date' AS column_name, 7::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "birth_date" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "birth_date" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'death_date' AS column_name, 8::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "death_date" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "death_date" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'birth_country' AS column_name, 9::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "birth_country" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "birth_country" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'record_owner' AS column_name, 10::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_owner" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_owner" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'record_source' AS column_name, 11::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_source" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_source" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'effective_start_dt' AS column_name, 12::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "effective_start_dt" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "effective_start_dt" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'effective_end_dt' AS column_name, 13::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "effective_end_dt" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "effective_end_dt" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'load_dt' AS column_name, 14::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "load_dt" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "load_dt" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_profile' AS table_name, 'hash_id' AS column_name, 15::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "hash_id" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "hash_id" IS NULL) / count(*) END AS null_pct FROM sat_person_profile
UNION ALL
SELECT 'sat_person_address' AS table_name, 'h_person_sid' AS column_name, 1::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "h_person_sid" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "h_person_sid" IS NULL) / count(*) END AS null_pct FROM sat_person_address
UNION ALL
SELECT 'sat_person_address' AS table_name, 'record_source_person_address_id' AS column_name, 2::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_source_person_address_id" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_source_person_address_id" IS NULL) / count(*) END AS null_pct FROM sat_person_address
UNION ALL
SELECT 'sat_person_address' AS table_name, 'address_line' AS column_name, 3::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "address_line" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "address_line" IS NULL) / count(*) END AS null_pct FROM sat_person_address
UNION ALL
SELECT 'sat_person_address' AS table_name, 'city' AS column_name, 4::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "city" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "city" IS NULL) / count(*) END AS null_pct FROM sat_person_address
UNION ALL
SELECT 'sat_person_address' AS table_name, 'postal_code' AS column_name, 5::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "postal_code" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "postal_code" IS NULL) / count(*) END AS null_pct FROM sat_person_address
UNION ALL
SELECT 'sat_person_address' AS table_name, 'county' AS column_name, 6::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "county" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "county" IS NULL) / count(*) END AS null_pct FROM sat_person_address
UNION ALL
SELECT 'sat_person_address' AS table_name, 'record_owner' AS column_name, 7::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_owner" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_owner" IS NULL) / count(*) END AS null_pct FROM sat_person_address
UNION ALL
SELECT 'sat_person_address' AS table_name, 'record_source' AS column_name, 8::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_source" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_source" IS NULL) / count(*) END AS null_pct FROM sat_person_address
UNION ALL
SELECT 'sat_person_address' AS table_name, 'effective_start_dt' AS column_name, 9::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "effective_start_dt" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "effective_start_dt" IS NULL) / count(*) END AS null_pct FROM sat_person_address
UNION ALL
SELECT 'sat_person_address' AS table_name, 'effective_end_dt' AS column_name, 10::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "effective_end_dt" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "effective_end_dt" IS NULL) / count(*) END AS null_pct FROM sat_person_address
UNION ALL
SELECT 'sat_person_address' AS table_name, 'load_dt' AS column_name, 11::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "load_dt" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "load_dt" IS NULL) / count(*) END AS null_pct FROM sat_person_address
UNION ALL
SELECT 'sat_person_address' AS table_name, 'hash_id' AS column_name, 12::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "hash_id" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "hash_id" IS NULL) / count(*) END AS null_pct FROM sat_person_address
UNION ALL
SELECT 'sat_person_condition' AS table_name, 'h_person_condition_sid' AS column_name, 1::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "h_person_condition_sid" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "h_person_condition_sid" IS NULL) / count(*) END AS null_pct FROM sat_person_condition
UNION ALL
SELECT 'sat_person_condition' AS table_name, 'record_source_person_condition_id' AS column_name, 2::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_source_person_condition_id" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_source_person_condition_id" IS NULL) / count(*) END AS null_pct FROM sat_person_condition
UNION ALL
SELECT 'sat_person_condition' AS table_name, 'condition_name' AS column_name, 3::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "condition_name" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "condition_name" IS NULL) / count(*) END AS null_pct FROM sat_person_condition
UNION ALL
SELECT 'sat_person_condition' AS table_name, 'date_diagnosed' AS column_name, 4::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "date_diagnosed" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "date_diagnosed" IS NULL) / count(*) END AS null_pct FROM sat_person_condition
UNION ALL
SELECT 'sat_person_condition' AS table_name, 'outbreak_name' AS column_name, 5::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "outbreak_name" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "outbreak_name" IS NULL) / count(*) END AS null_pct FROM sat_person_condition
UNION ALL
SELECT 'sat_person_condition' AS table_name, 'outbreak_associated' AS column_name, 6::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "outbreak_associated" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "outbreak_associated" IS NULL) / count(*) END AS null_pct FROM sat_person_condition
UNION ALL
SELECT 'sat_person_condition' AS table_name, 'record_owner' AS column_name, 7::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_owner" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_owner" IS NULL) / count(*) END AS null_pct FROM sat_person_condition
UNION ALL
SELECT 'sat_person_condition' AS table_name, 'record_source' AS column_name, 8::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_source" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_source" IS NULL) / count(*) END AS null_pct FROM sat_person_condition
UNION ALL
SELECT 'sat_person_condition' AS table_name, 'effective_start_dt' AS column_name, 9::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "effective_start_dt" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "effective_start_dt" IS NULL) / count(*) END AS null_pct FROM sat_person_condition
UNION ALL
SELECT 'sat_person_condition' AS table_name, 'effective_end_dt' AS column_name, 10::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "effective_end_dt" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "effective_end_dt" IS NULL) / count(*) END AS null_pct FROM sat_person_condition
UNION ALL
SELECT 'sat_person_condition' AS table_name, 'load_dt' AS column_name, 11::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "load_dt" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "load_dt" IS NULL) / count(*) END AS null_pct FROM sat_person_condition
UNION ALL
SELECT 'sat_person_condition' AS table_name, 'hash_id' AS column_name, 12::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "hash_id" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "hash_id" IS NULL) / count(*) END AS null_pct FROM sat_person_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'h_condition_sid' AS column_name, 1::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "h_condition_sid" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "h_condition_sid" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'record_source_condition_id' AS column_name, 2::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_source_condition_id" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_source_condition_id" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'condition_name' AS column_name, 3::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "condition_name" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "condition_name" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'cdc_code' AS column_name, 4::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "cdc_code" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "cdc_code" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'contact_lead_in' AS column_name, 5::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "contact_lead_in" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "contact_lead_in" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'active' AS column_name, 6::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "active" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "active" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'condition_code' AS column_name, 7::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "condition_code" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "condition_code" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'mdro' AS column_name, 8::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "mdro" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "mdro" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'record_owner' AS column_name, 9::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_owner" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_owner" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'record_source' AS column_name, 10::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_source" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_source" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'effective_start_dt' AS column_name, 11::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "effective_start_dt" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "effective_start_dt" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'effective_end_dt' AS column_name, 12::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "effective_end_dt" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "effective_end_dt" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'load_dt' AS column_name, 13::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "load_dt" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "load_dt" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'sat_condition' AS table_name, 'hash_id' AS column_name, 14::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "hash_id" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "hash_id" IS NULL) / count(*) END AS null_pct FROM sat_condition
UNION ALL
SELECT 'link_person_condition' AS table_name, 'h_person_sid' AS column_name, 1::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "h_person_sid" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "h_person_sid" IS NULL) / count(*) END AS null_pct FROM link_person_condition
UNION ALL
SELECT 'link_person_condition' AS table_name, 'h_person_condition_sid' AS column_name, 2::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "h_person_condition_sid" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "h_person_condition_sid" IS NULL) / count(*) END AS null_pct FROM link_person_condition
UNION ALL
SELECT 'link_person_condition' AS table_name, 'h_condition_sid' AS column_name, 3::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "h_condition_sid" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "h_condition_sid" IS NULL) / count(*) END AS null_pct FROM link_person_condition
UNION ALL
SELECT 'link_person_condition' AS table_name, 'record_owner' AS column_name, 4::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_owner" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_owner" IS NULL) / count(*) END AS null_pct FROM link_person_condition
UNION ALL
SELECT 'link_person_condition' AS table_name, 'record_source' AS column_name, 5::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "record_source" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "record_source" IS NULL) / count(*) END AS null_pct FROM link_person_condition
UNION ALL
SELECT 'link_person_condition' AS table_name, 'load_dt' AS column_name, 6::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "load_dt" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "load_dt" IS NULL) / count(*) END AS null_pct FROM link_person_condition
UNION ALL
SELECT 'link_person_condition' AS table_name, 'hash_id' AS column_name, 7::BIGINT AS ordinal_position, count(*) AS row_cnt, count(*) FILTER (WHERE "hash_id" IS NULL) AS null_cnt, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE "hash_id" IS NULL) / count(*) END AS null_pct FROM link_person_condition
