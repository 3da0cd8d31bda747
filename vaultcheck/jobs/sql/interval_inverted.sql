SELECT count(*) FILTER (WHERE effective_end_dt IS NOT NULL
                          AND effective_start_dt >= effective_end_dt) AS start_after_or_equals_end
FROM sat_person_profile
