SELECT h_person_sid, record_owner, sum(n)::BIGINT AS open_cnt, count(*) AS distinct_open_cnt
FROM (SELECT *, count(*) AS n FROM sat_person_profile WHERE effective_end_dt IS NULL GROUP BY ALL)
GROUP BY h_person_sid, record_owner HAVING sum(n) > 1
