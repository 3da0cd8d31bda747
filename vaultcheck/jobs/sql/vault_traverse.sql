SELECT P.record_source_person_id, C.record_source_person_condition_id,
       D.record_source_condition_id, L.record_owner
FROM link_person_condition L
JOIN sat_person_profile P ON L.h_person_sid = P.h_person_sid AND L.record_owner = P.record_owner
JOIN sat_person_condition C ON L.h_person_condition_sid = C.h_person_condition_sid
                            AND L.record_owner = C.record_owner
JOIN sat_condition D ON L.h_condition_sid = D.h_condition_sid AND L.record_owner = D.record_owner
WHERE P.effective_end_dt IS NULL AND C.effective_end_dt IS NULL AND D.effective_end_dt IS NULL
