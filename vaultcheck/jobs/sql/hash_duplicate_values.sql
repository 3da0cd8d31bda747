SELECT hash_id, sum(n)::BIGINT AS row_cnt, count(*) AS distinct_row_cnt
FROM (SELECT *, count(*) AS n FROM sat_person_profile GROUP BY ALL)
GROUP BY hash_id HAVING sum(n) > 1
