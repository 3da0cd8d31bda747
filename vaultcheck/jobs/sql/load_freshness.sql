SELECT 'sat_person_profile' AS table_name, record_owner, count(*) AS row_cnt, max(load_dt) AS last_load_dt,
       date_diff('day', CAST(max(load_dt) AS DATE), DATE '2026-12-31') AS days_since_last_load,
       count(*) FILTER (WHERE CAST(load_dt AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31')
         AS rows_in_window
FROM sat_person_profile GROUP BY record_owner
UNION ALL
SELECT 'sat_person_address' AS table_name, record_owner, count(*) AS row_cnt, max(load_dt) AS last_load_dt,
       date_diff('day', CAST(max(load_dt) AS DATE), DATE '2026-12-31') AS days_since_last_load,
       count(*) FILTER (WHERE CAST(load_dt AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31')
         AS rows_in_window
FROM sat_person_address GROUP BY record_owner
UNION ALL
SELECT 'sat_person_condition' AS table_name, record_owner, count(*) AS row_cnt, max(load_dt) AS last_load_dt,
       date_diff('day', CAST(max(load_dt) AS DATE), DATE '2026-12-31') AS days_since_last_load,
       count(*) FILTER (WHERE CAST(load_dt AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31')
         AS rows_in_window
FROM sat_person_condition GROUP BY record_owner
UNION ALL
SELECT 'sat_condition' AS table_name, record_owner, count(*) AS row_cnt, max(load_dt) AS last_load_dt,
       date_diff('day', CAST(max(load_dt) AS DATE), DATE '2026-12-31') AS days_since_last_load,
       count(*) FILTER (WHERE CAST(load_dt AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31')
         AS rows_in_window
FROM sat_condition GROUP BY record_owner
UNION ALL
SELECT 'link_person_condition' AS table_name, record_owner, count(*) AS row_cnt, max(load_dt) AS last_load_dt,
       date_diff('day', CAST(max(load_dt) AS DATE), DATE '2026-12-31') AS days_since_last_load,
       count(*) FILTER (WHERE CAST(load_dt AS DATE) BETWEEN DATE '2026-12-01' AND DATE '2026-12-31')
         AS rows_in_window
FROM link_person_condition GROUP BY record_owner
