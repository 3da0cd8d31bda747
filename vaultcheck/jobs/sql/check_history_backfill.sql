WITH runs AS (
  SELECT unnest(generate_series(TIMESTAMP '2020-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)) AS run_ts
), vault AS (
  SELECT 'sat_person_profile' AS table_name, load_dt, hash_id, effective_start_dt AS s, effective_end_dt AS e FROM sat_person_profile
  UNION ALL SELECT 'sat_person_address', load_dt, hash_id, effective_start_dt, effective_end_dt FROM sat_person_address
  UNION ALL SELECT 'sat_person_condition', load_dt, hash_id, effective_start_dt, effective_end_dt FROM sat_person_condition
  UNION ALL SELECT 'sat_condition', load_dt, hash_id, effective_start_dt, effective_end_dt FROM sat_condition
  UNION ALL SELECT 'link_person_condition', load_dt, hash_id, NULL, NULL FROM link_person_condition
), hashes AS (
  SELECT run_ts, table_name, hash_id, count(*) AS n, count(*) FILTER (s >= e) AS inverted
  FROM runs JOIN vault ON load_dt < run_ts GROUP BY ALL
), found AS (
  SELECT run_ts, table_name, sum(n) AS row_cnt, count(*) FILTER (n > 1) AS shared, sum(inverted) AS inverted
  FROM hashes GROUP BY ALL
), grid AS (
  SELECT run_ts, table_name, metric
  FROM runs, (SELECT DISTINCT table_name FROM vault),
    (VALUES ('row_cnt'), ('hash_id_duplications'), ('start_after_or_equals_end')) AS m(metric)
  WHERE metric <> 'start_after_or_equals_end' OR table_name LIKE 'sat%'
), filled AS (
  SELECT run_ts, table_name, metric, CAST(coalesce(CASE metric WHEN 'row_cnt' THEN row_cnt
    WHEN 'hash_id_duplications' THEN shared ELSE inverted END, 0) AS BIGINT) AS value
  FROM grid LEFT JOIN found USING (run_ts, table_name)
)
SELECT *, value - lag(value) OVER (PARTITION BY table_name, metric ORDER BY run_ts) AS change FROM filled
