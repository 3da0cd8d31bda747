WITH s AS (SELECT id AS record_source_person_id, first_name, last_name, birth_date,
                  CAST(date_of_death AS DATE) AS death_date
           FROM src_person),
t AS (SELECT record_source_person_id, first_name, last_name, birth_date, death_date
      FROM sat_person_profile
      WHERE effective_end_dt IS NULL AND record_source = 'epitrax' AND record_owner = 'CDB'),
sp AS (SELECT *, row_number() OVER (ORDER BY record_source_person_id NULLS FIRST,
                   first_name NULLS FIRST, last_name NULLS FIRST, birth_date NULLS FIRST,
                   death_date NULLS FIRST) AS row_position FROM s),
tp AS (SELECT *, row_number() OVER (ORDER BY record_source_person_id NULLS FIRST,
                   first_name NULLS FIRST, last_name NULLS FIRST, birth_date NULLS FIRST,
                   death_date NULLS FIRST) AS row_position FROM t)
SELECT sp.row_position::BIGINT AS row_position, sp.record_source_person_id, sp.first_name,
       sp.last_name, sp.birth_date, sp.death_date
FROM sp LEFT JOIN tp ON sp.row_position = tp.row_position
WHERE tp.row_position IS NULL
   OR sp.record_source_person_id IS DISTINCT FROM tp.record_source_person_id
   OR sp.first_name IS DISTINCT FROM tp.first_name
   OR sp.last_name IS DISTINCT FROM tp.last_name
   OR sp.birth_date IS DISTINCT FROM tp.birth_date
   OR sp.death_date IS DISTINCT FROM tp.death_date
