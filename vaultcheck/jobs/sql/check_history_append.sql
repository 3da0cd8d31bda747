WITH a AS (
SELECT 'sat_person_profile' AS table_name, (SELECT count(*) FROM (SELECT hash_id FROM sat_person_profile GROUP BY hash_id HAVING count(*) > 1)) AS hash_id_duplications
  UNION ALL
  SELECT 'sat_person_address' AS table_name, (SELECT count(*) FROM (SELECT hash_id FROM sat_person_address GROUP BY hash_id HAVING count(*) > 1)) AS hash_id_duplications
  UNION ALL
  SELECT 'sat_person_condition' AS table_name, (SELECT count(*) FROM (SELECT hash_id FROM sat_person_condition GROUP BY hash_id HAVING count(*) > 1)) AS hash_id_duplications
  UNION ALL
  SELECT 'sat_condition' AS table_name, (SELECT count(*) FROM (SELECT hash_id FROM sat_condition GROUP BY hash_id HAVING count(*) > 1)) AS hash_id_duplications
  UNION ALL
  SELECT 'link_person_condition' AS table_name, (SELECT count(*) FROM (SELECT hash_id FROM link_person_condition GROUP BY hash_id HAVING count(*) > 1)) AS hash_id_duplications)
SELECT 'prod' AS env, TIMESTAMP '2027-01-01 06:00:00' AS run_ts, table_name, hash_id_duplications FROM a
UNION ALL
SELECT 'prod', TIMESTAMP '2027-01-02 06:00:00', table_name, hash_id_duplications FROM a
