SELECT count(*) FILTER (WHERE effective_end_dt IS NOT NULL
                          AND effective_end_dt > TIMESTAMP '2027-01-01 00:00:00') AS end_in_future
FROM sat_person_profile
