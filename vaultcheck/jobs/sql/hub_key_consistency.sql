WITH r AS (SELECT DISTINCT record_source, record_source_person_id, h_person_sid
           FROM sat_person_profile WHERE record_source_person_id IS NOT NULL)
SELECT 'id_to_many_keys' AS kind, record_source, record_source_person_id,
       CAST(NULL AS VARCHAR) AS h_person_sid, count(h_person_sid) AS value_cnt
FROM r GROUP BY record_source, record_source_person_id HAVING count(h_person_sid) > 1
UNION ALL
SELECT 'key_to_many_ids', record_source, CAST(NULL AS BIGINT), h_person_sid,
       count(record_source_person_id)
FROM r GROUP BY record_source, h_person_sid HAVING count(record_source_person_id) > 1
