WITH large_c AS (
  SELECT record_source_person_id, sum(sn) AS source_n, sum(tn) AS target_n
  FROM (SELECT *, 1 AS sn, 0 AS tn FROM (SELECT p.id AS record_source_person_id
  FROM src_person p JOIN src_person_condition pc ON pc.person_id = p.id
  JOIN src_condition c ON c.id = pc.condition_id
  WHERE c.id IN (41, 44, 75, 96, 95, 97, 121, 176, 177, 178, 216, 179, 180, 181, 182, 86, 87, 89, 85, 88, 90, 91, 93))
        UNION ALL
        SELECT *, 0 AS sn, 1 AS tn FROM (SELECT P.record_source_person_id
  FROM sat_person_profile P
  JOIN link_person_condition L ON L.h_person_sid = P.h_person_sid AND L.record_owner = P.record_owner
  JOIN sat_person_condition C ON L.h_person_condition_sid = C.h_person_condition_sid
                              AND C.record_owner = L.record_owner
  JOIN sat_condition D ON L.h_condition_sid = D.h_condition_sid AND D.record_owner = L.record_owner
  WHERE P.effective_end_dt IS NULL AND C.effective_end_dt IS NULL AND D.effective_end_dt IS NULL
    AND D.record_source_condition_id IN (41, 44, 75, 96, 95, 97, 121, 176, 177, 178, 216, 179, 180, 181, 182, 86, 87, 89, 85, 88, 90, 91, 93)))
  GROUP BY ALL),
small_c AS (
  SELECT record_source_person_id, sum(sn) AS source_n, sum(tn) AS target_n
  FROM (SELECT *, 1 AS sn, 0 AS tn FROM (SELECT p.id AS record_source_person_id
  FROM src_person p JOIN src_person_condition pc ON pc.person_id = p.id
  JOIN src_condition c ON c.id = pc.condition_id
  WHERE c.id IN (115, 129))
        UNION ALL
        SELECT *, 0 AS sn, 1 AS tn FROM (SELECT P.record_source_person_id
  FROM sat_person_profile P
  JOIN link_person_condition L ON L.h_person_sid = P.h_person_sid AND L.record_owner = P.record_owner
  JOIN sat_person_condition C ON L.h_person_condition_sid = C.h_person_condition_sid
                              AND C.record_owner = L.record_owner
  JOIN sat_condition D ON L.h_condition_sid = D.h_condition_sid AND D.record_owner = L.record_owner
  WHERE P.effective_end_dt IS NULL AND C.effective_end_dt IS NULL AND D.effective_end_dt IS NULL
    AND D.record_source_condition_id IN (115, 129)))
  GROUP BY ALL),
rest_c AS (
  SELECT record_source_person_id, sum(sn) AS source_n, sum(tn) AS target_n
  FROM (SELECT *, 1 AS sn, 0 AS tn FROM (SELECT p.id AS record_source_person_id
  FROM src_person p JOIN src_person_condition pc ON pc.person_id = p.id
  JOIN src_condition c ON c.id = pc.condition_id
  WHERE c.id NOT IN (41, 44, 75, 96, 95, 97, 121, 176, 177, 178, 216, 179, 180, 181, 182, 86, 87, 89, 85, 88, 90, 91, 93, 115, 129))
        UNION ALL
        SELECT *, 0 AS sn, 1 AS tn FROM (SELECT P.record_source_person_id
  FROM sat_person_profile P
  JOIN link_person_condition L ON L.h_person_sid = P.h_person_sid AND L.record_owner = P.record_owner
  JOIN sat_person_condition C ON L.h_person_condition_sid = C.h_person_condition_sid
                              AND C.record_owner = L.record_owner
  JOIN sat_condition D ON L.h_condition_sid = D.h_condition_sid AND D.record_owner = L.record_owner
  WHERE P.effective_end_dt IS NULL AND C.effective_end_dt IS NULL AND D.effective_end_dt IS NULL
    AND D.record_source_condition_id NOT IN (41, 44, 75, 96, 95, 97, 121, 176, 177, 178, 216, 179, 180, 181, 182, 86, 87, 89, 85, 88, 90, 91, 93, 115, 129)))
  GROUP BY ALL)
SELECT 'large' AS cohort, coalesce(sum(source_n), 0)::BIGINT AS source_cnt,
       coalesce(sum(target_n), 0)::BIGINT AS target_cnt,
       coalesce(sum(greatest(source_n - target_n, 0)), 0)::BIGINT AS source_only_cnt,
       coalesce(sum(greatest(target_n - source_n, 0)), 0)::BIGINT AS target_only_cnt
FROM large_c
UNION ALL
SELECT 'small' AS cohort, coalesce(sum(source_n), 0)::BIGINT AS source_cnt,
       coalesce(sum(target_n), 0)::BIGINT AS target_cnt,
       coalesce(sum(greatest(source_n - target_n, 0)), 0)::BIGINT AS source_only_cnt,
       coalesce(sum(greatest(target_n - source_n, 0)), 0)::BIGINT AS target_only_cnt
FROM small_c
UNION ALL
SELECT 'rest' AS cohort, coalesce(sum(source_n), 0)::BIGINT AS source_cnt,
       coalesce(sum(target_n), 0)::BIGINT AS target_cnt,
       coalesce(sum(greatest(source_n - target_n, 0)), 0)::BIGINT AS source_only_cnt,
       coalesce(sum(greatest(target_n - source_n, 0)), 0)::BIGINT AS target_only_cnt
FROM rest_c
