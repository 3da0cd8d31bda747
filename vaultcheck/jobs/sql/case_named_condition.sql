WITH s AS (
  SELECT p.first_name, p.last_name,
         CASE p.birth_gender WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'UNK' THEN 'Unknown'
              ELSE 'None' END AS birth_gender,
         p.birth_date, c.name AS condition_name, c.cdc_code, pc.date_diagnosed, pc.outbreak_name,
         pc.outbreak_associated
  FROM src_person p JOIN src_person_condition pc ON pc.person_id = p.id
  JOIN src_condition c ON c.id = pc.condition_id
  WHERE c.name = 'COVID-19'),
t AS (
  SELECT P.first_name, P.last_name, P.birth_gender, P.birth_date, C.condition_name,
         D.cdc_code, C.date_diagnosed, C.outbreak_name, C.outbreak_associated
  FROM sat_person_profile P
  JOIN link_person_condition L ON L.h_person_sid = P.h_person_sid AND L.record_owner = P.record_owner
  JOIN sat_person_condition C ON L.h_person_condition_sid = C.h_person_condition_sid
                              AND C.record_owner = L.record_owner
  JOIN sat_condition D ON L.h_condition_sid = D.h_condition_sid AND D.record_owner = L.record_owner
  WHERE P.effective_end_dt IS NULL AND C.effective_end_dt IS NULL AND D.effective_end_dt IS NULL
    AND D.condition_name = 'COVID-19' AND P.record_owner = 'CDB'
    AND L.record_owner = 'CDB'),
c AS (SELECT first_name, last_name, birth_gender, birth_date, condition_name, cdc_code,
             date_diagnosed, outbreak_name, outbreak_associated,
             sum(sn)::BIGINT AS source_n, sum(tn)::BIGINT AS target_n
      FROM (SELECT *, 1 AS sn, 0 AS tn FROM s UNION ALL SELECT *, 0 AS sn, 1 AS tn FROM t)
      GROUP BY ALL)
SELECT * FROM c WHERE source_n <> target_n
