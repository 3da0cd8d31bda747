WITH s AS (SELECT id AS record_source_person_id, first_name, last_name, birth_date,
             CAST(date_of_death AS DATE) AS death_date
      FROM src_person),
t AS (SELECT record_source_person_id, first_name, last_name, birth_date, death_date
      FROM sat_person_profile
      WHERE effective_end_dt IS NULL AND record_source = 'epitrax' AND record_owner = 'CDB'),
k AS (
  SELECT coalesce(a.record_source_person_id, b.record_source_person_id) AS record_source_person_id,
         coalesce(a.n, 0) AS source_n, coalesce(b.n, 0) AS target_n,
         CASE WHEN a.first_name IS DISTINCT FROM b.first_name THEN 'first_name' END AS d_first,
         CASE WHEN a.last_name IS DISTINCT FROM b.last_name THEN 'last_name' END AS d_last,
         CASE WHEN a.birth_date IS DISTINCT FROM b.birth_date THEN 'birth_date' END AS d_birth,
         CASE WHEN a.death_date IS DISTINCT FROM b.death_date THEN 'death_date' END AS d_death
  FROM (SELECT record_source_person_id, count(*) AS n, any_value(first_name) AS first_name,
               any_value(last_name) AS last_name, any_value(birth_date) AS birth_date,
               any_value(death_date) AS death_date
        FROM s GROUP BY record_source_person_id) a
  FULL OUTER JOIN
       (SELECT record_source_person_id, count(*) AS n, any_value(first_name) AS first_name,
               any_value(last_name) AS last_name, any_value(birth_date) AS birth_date,
               any_value(death_date) AS death_date
        FROM t GROUP BY record_source_person_id) b
  ON a.record_source_person_id IS NOT DISTINCT FROM b.record_source_person_id),
d AS (
  SELECT *, list_filter([d_birth, d_death, d_first, d_last], lambda x: x IS NOT NULL) AS diffs FROM k),
st AS (
  SELECT *, CASE WHEN target_n = 0 THEN 'missing' WHEN source_n = 0 THEN 'extra'
                 WHEN source_n > 1 OR target_n > 1 THEN 'duplicate'
                 WHEN len(diffs) > 0 THEN 'changed' ELSE 'clean' END AS status
  FROM d)
SELECT v.column_name,
       (SELECT count(*) FROM st WHERE st.status = 'changed' AND list_contains(st.diffs, v.column_name))
         AS changed_key_cnt
FROM (VALUES ('first_name'), ('last_name'), ('birth_date'), ('death_date')) v(column_name)
