SELECT count(*) AS pk_duplicates
FROM (SELECT 1 FROM sat_person_profile GROUP BY h_person_sid, record_owner, load_dt
      HAVING count(*) > 1)
