WITH s AS (SELECT column_name,
                  CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                       WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                       ELSE lower(column_type) END AS t
           FROM (DESCRIBE SELECT id AS record_source_person_id, first_name, last_name, birth_date,
                                 date_of_death AS death_date FROM src_person)),
t AS (SELECT column_name,
             CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                  WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                  ELSE lower(column_type) END AS t
      FROM (DESCRIBE SELECT record_source_person_id, first_name, last_name, birth_date, death_date,
                            birth_country FROM sat_person_profile))
SELECT coalesce(s.column_name, t.column_name) AS column_name, s.t AS source_type, t.t AS target_type
FROM s FULL OUTER JOIN t ON s.column_name = t.column_name
WHERE s.t IS DISTINCT FROM t.t
