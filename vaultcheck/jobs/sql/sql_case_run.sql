WITH sides AS (
  SELECT 'prod' AS env, 1 AS s, id, city, postal_code, CAST(created_at AS DATE) AS day FROM src_person_address
  UNION ALL SELECT 'uat', 1, id, city, postal_code, CAST(created_at AS DATE) FROM uat_src_person_address
  UNION ALL SELECT 'prod', 0, record_source_person_address_id, city, postal_code, CAST(load_dt AS DATE)
    FROM sat_person_address WHERE effective_end_dt IS NULL
  UNION ALL SELECT 'uat', 0, record_source_person_address_id, city, postal_code, CAST(load_dt AS DATE)
    FROM uat_sat_person_address WHERE effective_end_dt IS NULL
), spans(use_time_interval, first_day, last_day) AS (
  VALUES (true, DATE '2026-12-01', DATE '2026-12-31'), (false, DATE '1900-01-01', DATE '2100-01-01')
), occurring AS (
  SELECT env, use_time_interval, id, city, postal_code, sum(s) AS n, sum(1 - s) AS m
  FROM sides JOIN spans ON day BETWEEN first_day AND last_day GROUP BY ALL
), totals AS (
  SELECT env, use_time_interval, CAST(sum(n) AS BIGINT) AS source_cnt, CAST(sum(m) AS BIGINT) AS target_cnt,
    CAST(sum(greatest(n - m, 0)) AS BIGINT) AS source_only, CAST(sum(greatest(m - n, 0)) AS BIGINT) AS target_only_cnt
  FROM occurring GROUP BY ALL
)
SELECT env, use_time_interval, source_cnt, target_cnt, source_cnt - target_cnt AS diff_cnt,
  CASE WHEN target_cnt = 0 THEN 0.0 WHEN source_cnt = 0 THEN NULL ELSE 100.0 * target_cnt / source_cnt END AS completion_pct,
  source_only AS rows_diff_values_cnt, target_only_cnt
FROM totals
