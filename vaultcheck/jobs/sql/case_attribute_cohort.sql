WITH s AS (SELECT id AS record_source_person_id, 'Female' AS current_gender
           FROM src_person WHERE current_gender = 'F'),
t AS (SELECT record_source_person_id, current_gender FROM sat_person_profile
      WHERE record_source = 'epitrax' AND current_gender = 'Female' AND effective_end_dt IS NULL),
k AS (
  SELECT coalesce(a.record_source_person_id, b.record_source_person_id) AS record_source_person_id,
         coalesce(a.n, 0) AS source_n, coalesce(b.n, 0) AS target_n,
         a.g IS DISTINCT FROM b.g AS differs
  FROM (SELECT record_source_person_id, count(*) AS n, any_value(current_gender) AS g
        FROM s GROUP BY 1) a
  FULL OUTER JOIN (SELECT record_source_person_id, count(*) AS n, any_value(current_gender) AS g
                   FROM t GROUP BY 1) b
  ON a.record_source_person_id IS NOT DISTINCT FROM b.record_source_person_id),
st AS (SELECT *, CASE WHEN target_n = 0 THEN 'missing' WHEN source_n = 0 THEN 'extra'
                      WHEN source_n > 1 OR target_n > 1 THEN 'duplicate'
                      WHEN differs THEN 'changed' ELSE 'clean' END AS status FROM k)
SELECT record_source_person_id, status, source_n::BIGINT AS source_n, target_n::BIGINT AS target_n
FROM st WHERE status <> 'clean'
