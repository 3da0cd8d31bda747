SELECT * FROM (
  SELECT h_person_sid, record_owner, effective_start_dt, effective_end_dt, load_dt, hash_id,
         coalesce(effective_start_dt >= effective_end_dt, false) AS inverted,
         coalesce(effective_start_dt > effective_end_dt + INTERVAL 60 MINUTE, false)
           AS beyond_tolerance,
         coalesce(effective_end_dt > TIMESTAMP '2027-01-01 00:00:00', false) AS future_end
  FROM sat_person_profile WHERE effective_end_dt IS NOT NULL)
WHERE inverted OR beyond_tolerance OR future_end
