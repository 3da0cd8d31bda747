SELECT count(*) FILTER (WHERE effective_start_dt > prev_end) AS gap_btw_start_and_prevend
FROM (SELECT *, lag(effective_end_dt) OVER (PARTITION BY h_person_sid, record_owner
             ORDER BY effective_start_dt ASC NULLS FIRST, load_dt ASC NULLS FIRST,
                      effective_end_dt ASC NULLS FIRST) AS prev_end
      FROM sat_person_profile)
