SELECT L.record_owner, count(*) AS link_rows,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM sat_person_profile P
         WHERE P.h_person_sid = L.h_person_sid AND P.record_owner = L.record_owner)) AS no_person,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM sat_person_condition C
         WHERE C.h_person_condition_sid = L.h_person_condition_sid
           AND C.record_owner = L.record_owner)) AS no_case,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM sat_condition D
         WHERE D.h_condition_sid = L.h_condition_sid AND D.record_owner = L.record_owner))
         AS no_condition
FROM link_person_condition L
GROUP BY L.record_owner
