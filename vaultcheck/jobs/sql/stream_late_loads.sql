SELECT record_owner, count(*) AS loaded_rows,
       count(*) FILTER (WHERE date_diff('microsecond', effective_start_dt, load_dt) > 86400000000)
         AS late_rows,
       max(date_diff('microsecond', effective_start_dt, load_dt)) AS max_delay_us
FROM sat_person_profile
WHERE effective_start_dt IS NOT NULL AND load_dt IS NOT NULL
GROUP BY record_owner
