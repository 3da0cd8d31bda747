WITH s AS (
  SELECT p.id AS record_source_person_id, a.id AS record_source_person_address_id
  FROM src_person p JOIN src_person_address a ON a.person_id = p.id),
t AS (
  SELECT DISTINCT p.record_source_person_id, a.record_source_person_address_id
  FROM sat_person_profile p JOIN sat_person_address a
    ON a.h_person_sid = p.h_person_sid AND a.record_owner = p.record_owner
  WHERE p.effective_end_dt IS NULL AND a.effective_end_dt IS NULL
    AND p.record_source = 'epitrax'),
k AS (
  SELECT coalesce(x.record_source_person_id, y.record_source_person_id) AS record_source_person_id,
         coalesce(x.record_source_person_address_id, y.record_source_person_address_id)
           AS record_source_person_address_id,
         coalesce(x.n, 0) AS source_n, coalesce(y.n, 0) AS target_n
  FROM (SELECT *, count(*) AS n FROM s GROUP BY ALL) x
  FULL OUTER JOIN (SELECT *, count(*) AS n FROM t GROUP BY ALL) y
  ON x.record_source_person_id IS NOT DISTINCT FROM y.record_source_person_id
 AND x.record_source_person_address_id IS NOT DISTINCT FROM y.record_source_person_address_id)
SELECT record_source_person_id, record_source_person_address_id,
       CASE WHEN target_n = 0 THEN 'missing' WHEN source_n = 0 THEN 'extra' ELSE 'duplicate' END
         AS status,
       source_n::BIGINT AS source_n, target_n::BIGINT AS target_n
FROM k WHERE NOT (source_n = 1 AND target_n = 1)
