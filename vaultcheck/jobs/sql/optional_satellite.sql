SELECT P.record_source_person_id, P.record_owner, A.record_source_person_address_id, A.address_line
FROM (SELECT * FROM sat_person_profile
      WHERE effective_end_dt IS NULL AND record_source = 'epitrax') P
LEFT JOIN (SELECT * FROM sat_person_address WHERE effective_end_dt IS NULL) A
  ON A.h_person_sid = P.h_person_sid AND A.record_owner = P.record_owner
