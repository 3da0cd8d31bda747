SELECT count(*) AS hash_id_duplications
FROM (SELECT hash_id FROM sat_person_profile GROUP BY hash_id HAVING count(*) > 1)
