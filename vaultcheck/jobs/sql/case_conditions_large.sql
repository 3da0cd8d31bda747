WITH s AS (
  SELECT p.id AS record_source_person_id
  FROM src_person p JOIN src_person_condition pc ON pc.person_id = p.id
  JOIN src_condition c ON c.id = pc.condition_id
  WHERE c.id IN (41, 44, 75, 96, 95, 97, 121, 176, 177, 178, 216, 179, 180, 181, 182, 86, 87, 89, 85, 88, 90, 91, 93)),
t AS (
  SELECT P.record_source_person_id
  FROM sat_person_profile P
  JOIN link_person_condition L ON L.h_person_sid = P.h_person_sid AND L.record_owner = P.record_owner
  JOIN sat_person_condition C ON L.h_person_condition_sid = C.h_person_condition_sid
                              AND C.record_owner = L.record_owner
  JOIN sat_condition D ON L.h_condition_sid = D.h_condition_sid AND D.record_owner = L.record_owner
  WHERE P.effective_end_dt IS NULL AND C.effective_end_dt IS NULL AND D.effective_end_dt IS NULL
    AND D.record_source_condition_id IN (41, 44, 75, 96, 95, 97, 121, 176, 177, 178, 216, 179, 180, 181, 182, 86, 87, 89, 85, 88, 90, 91, 93)),
c AS (SELECT record_source_person_id, sum(sn)::BIGINT AS source_n, sum(tn)::BIGINT AS target_n
      FROM (SELECT *, 1 AS sn, 0 AS tn FROM s UNION ALL SELECT *, 0 AS sn, 1 AS tn FROM t)
      GROUP BY ALL)
SELECT * FROM c WHERE source_n <> target_n
