SELECT hash_id, count(*) AS row_cnt FROM sat_person_condition GROUP BY hash_id HAVING count(*) > 1
