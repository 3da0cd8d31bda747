WITH s AS (SELECT id AS record_source_person_id, first_name, last_name, birth_date,
             CAST(date_of_death AS DATE) AS death_date
      FROM src_person),
t AS (SELECT record_source_person_id, first_name, last_name, birth_date, death_date
      FROM sat_person_profile
      WHERE effective_end_dt IS NULL AND record_source = 'epitrax' AND record_owner = 'CDB'),
c AS (SELECT record_source_person_id, first_name, last_name, birth_date, death_date,
             sum(sn)::BIGINT AS source_n, sum(tn)::BIGINT AS target_n
      FROM (SELECT *, 1 AS sn, 0 AS tn FROM s UNION ALL SELECT *, 0 AS sn, 1 AS tn FROM t)
      GROUP BY ALL)
SELECT * FROM c WHERE source_n <> target_n
