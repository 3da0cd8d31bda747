-- keys as the production catalog declares them
SELECT 'sat_person_profile' AS table_name, true AS has_pks, (SELECT count(*) FROM (SELECT 1 FROM sat_person_profile GROUP BY h_person_sid, record_owner, load_dt HAVING count(*) > 1)) AS pk_duplicates
UNION ALL
SELECT 'sat_person_address' AS table_name, true AS has_pks, (SELECT count(*) FROM (SELECT 1 FROM sat_person_address GROUP BY h_person_sid, record_source_person_address_id, record_owner, load_dt HAVING count(*) > 1)) AS pk_duplicates
UNION ALL
SELECT 'sat_person_condition' AS table_name, true AS has_pks, (SELECT count(*) FROM (SELECT 1 FROM sat_person_condition GROUP BY h_person_condition_sid, record_owner, load_dt HAVING count(*) > 1)) AS pk_duplicates
UNION ALL
SELECT 'sat_condition' AS table_name, true AS has_pks, (SELECT count(*) FROM (SELECT 1 FROM sat_condition GROUP BY h_condition_sid HAVING count(*) > 1)) AS pk_duplicates
UNION ALL
SELECT 'link_person_condition', false, CAST(NULL AS BIGINT)
