SELECT count(*) FILTER (WHERE effective_end_dt IS NOT NULL
                          AND effective_start_dt > effective_end_dt + INTERVAL 60 MINUTE)
         AS start_after_end_plus_1h,
       count(*) FILTER (WHERE effective_end_dt IS NOT NULL
                          AND effective_start_dt < effective_end_dt + INTERVAL 60 MINUTE)
         AS start_before_end_plus_1h
FROM sat_person_profile
