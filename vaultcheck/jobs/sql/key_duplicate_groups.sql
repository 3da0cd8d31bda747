SELECT h_person_sid, record_owner, load_dt, sum(n)::BIGINT AS row_cnt, count(*) AS distinct_row_cnt
FROM (SELECT *, count(*) AS n FROM sat_person_profile GROUP BY ALL)
GROUP BY h_person_sid, record_owner, load_dt HAVING sum(n) > 1
