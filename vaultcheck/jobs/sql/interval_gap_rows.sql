SELECT h_person_sid, record_owner, effective_start_dt, load_dt, effective_end_dt, prev_end,
       date_diff('microsecond', prev_end, effective_start_dt) AS gap_us
FROM (SELECT *, lag(effective_end_dt) OVER (PARTITION BY h_person_sid, record_owner
             ORDER BY effective_start_dt ASC NULLS FIRST, load_dt ASC NULLS FIRST,
                      effective_end_dt ASC NULLS FIRST) AS prev_end
      FROM sat_person_profile)
WHERE effective_start_dt > prev_end
