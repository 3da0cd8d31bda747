SELECT h_person_sid, record_owner, record_source_person_id, first_name, last_name,
       effective_start_dt, effective_end_dt, load_dt, hash_id
FROM (SELECT *, row_number() OVER (
        PARTITION BY h_person_sid, record_owner
        ORDER BY effective_start_dt DESC NULLS LAST, load_dt DESC NULLS LAST,
                 hash_id DESC NULLS LAST, record_source_person_id DESC NULLS LAST,
                 first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 effective_end_dt DESC NULLS LAST) AS rn
      FROM sat_person_profile)
WHERE rn = 1
