WITH pairs AS (
  SELECT 'src_person' AS source_table, id, created_at FROM src_person
  UNION ALL SELECT 'src_person_address', id, created_at FROM src_person_address
  UNION ALL SELECT 'src_person_condition', id, created_at FROM src_person_condition
), vault AS (
  SELECT 'src_person' AS source_table, record_source_person_id AS id, record_source, effective_end_dt FROM sat_person_profile
  UNION ALL SELECT 'src_person_address', record_source_person_address_id, record_source, effective_end_dt FROM sat_person_address
  UNION ALL SELECT 'src_person_condition', record_source_person_condition_id, record_source, effective_end_dt FROM sat_person_condition
), traced AS (
  SELECT source_table, CAST(date_trunc('month', created_at) AS DATE) AS created_month,
    (source_table, id) IN (SELECT (source_table, id) FROM vault WHERE record_source = 'epitrax' AND id IS NOT NULL) AS arrived,
    (source_table, id) IN (SELECT (source_table, id) FROM vault WHERE record_source = 'epitrax' AND id IS NOT NULL
                           AND effective_end_dt IS NULL) AS is_current
  FROM pairs
)
SELECT source_table, created_month, count(*) AS source_cnt, count(*) FILTER (NOT arrived) AS never_arrived_cnt,
  count(*) FILTER (arrived AND NOT is_current) AS closed_cnt
FROM traced GROUP BY ALL
