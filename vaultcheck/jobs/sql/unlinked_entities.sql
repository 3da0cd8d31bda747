SELECT 'sat_person_profile' AS table_name, s.h_person_sid AS hub_key, s.record_owner, count(*) AS current_rows
FROM sat_person_profile s
WHERE s.effective_end_dt IS NULL
  AND NOT EXISTS (SELECT 1 FROM link_person_condition l
                  WHERE l.h_person_sid = s.h_person_sid AND l.record_owner = s.record_owner)
GROUP BY s.h_person_sid, s.record_owner
UNION ALL
SELECT 'sat_person_condition' AS table_name, s.h_person_condition_sid AS hub_key, s.record_owner, count(*) AS current_rows
FROM sat_person_condition s
WHERE s.effective_end_dt IS NULL
  AND NOT EXISTS (SELECT 1 FROM link_person_condition l
                  WHERE l.h_person_condition_sid = s.h_person_condition_sid AND l.record_owner = s.record_owner)
GROUP BY s.h_person_condition_sid, s.record_owner
UNION ALL
SELECT 'sat_condition' AS table_name, s.h_condition_sid AS hub_key, s.record_owner, count(*) AS current_rows
FROM sat_condition s
WHERE s.effective_end_dt IS NULL
  AND NOT EXISTS (SELECT 1 FROM link_person_condition l
                  WHERE l.h_condition_sid = s.h_condition_sid AND l.record_owner = s.record_owner)
GROUP BY s.h_condition_sid, s.record_owner
