SELECT * FROM sat_person_profile WHERE effective_end_dt IS NULL
