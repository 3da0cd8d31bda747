WITH s AS (SELECT id AS record_source_person_id, first_name, last_name, birth_date,
             CAST(date_of_death AS DATE) AS death_date
      FROM src_person),
t AS (SELECT record_source_person_id, first_name, last_name, birth_date, death_date
      FROM sat_person_profile
      WHERE effective_end_dt IS NULL AND record_source = 'epitrax' AND record_owner = 'CDB'),
c AS (SELECT record_source_person_id, first_name, last_name, birth_date, death_date,
             sum(sn) AS source_n, sum(tn) AS target_n
      FROM (SELECT *, 1 AS sn, 0 AS tn FROM s UNION ALL SELECT *, 0 AS sn, 1 AS tn FROM t)
      GROUP BY ALL),
n AS (SELECT sum(source_n)::BIGINT AS source_cnt, sum(target_n)::BIGINT AS target_cnt,
             sum(greatest(source_n - target_n, 0))::BIGINT AS rows_diff_values_cnt,
             sum(greatest(target_n - source_n, 0))::BIGINT AS target_only_cnt
      FROM c)
SELECT source_cnt, target_cnt, source_cnt - target_cnt AS diff_cnt,
       CASE WHEN target_cnt = 0 THEN 0.0 WHEN source_cnt = 0 THEN NULL
            ELSE 100.0::DOUBLE * target_cnt / source_cnt END AS completion_pct,
       5::BIGINT AS source_col_cnt, 0::BIGINT AS mismatched_col_cnt,
       CAST([] AS STRUCT(column_name VARCHAR, source_type VARCHAR, target_type VARCHAR)[])
         AS mismatched_cols,
       rows_diff_values_cnt, target_only_cnt
FROM n
