WITH s AS (SELECT id AS record_source_person_id, first_name, last_name, birth_date,
             CAST(date_of_death AS DATE) AS death_date
      FROM src_person),
t AS (SELECT record_source_person_id, first_name, last_name, birth_date, death_date
      FROM sat_person_profile
      WHERE effective_end_dt IS NULL AND record_source = 'epitrax' AND record_owner = 'CDB'),
n AS (SELECT (SELECT count(*) FROM s) AS source_cnt, (SELECT count(*) FROM t) AS target_cnt)
SELECT source_cnt, target_cnt, source_cnt - target_cnt AS diff_cnt,
       CASE WHEN target_cnt = 0 THEN 0.0 WHEN source_cnt = 0 THEN NULL
            ELSE 100.0::DOUBLE * target_cnt / source_cnt END AS completion_pct
FROM n
