WITH s AS (SELECT * FROM src_person
           WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31'),
t AS (SELECT * FROM sat_person_profile
      WHERE effective_end_dt IS NULL AND record_source = 'epitrax' AND record_owner = 'CDB'
        AND CAST(load_dt AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31'),
n AS (SELECT (SELECT count(*) FROM s) AS source_cnt, (SELECT count(*) FROM t) AS target_cnt)
SELECT DATE '2026-12-01' AS window_start, DATE '2026-12-31' AS window_end,
       source_cnt, target_cnt, source_cnt - target_cnt AS diff_cnt,
       CASE WHEN target_cnt = 0 THEN 0.0 WHEN source_cnt = 0 THEN NULL
            ELSE 100.0::DOUBLE * target_cnt / source_cnt END AS completion_pct
FROM n
