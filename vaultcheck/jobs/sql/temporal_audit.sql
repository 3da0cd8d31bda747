-- tables with a start column and a composite key in the production catalog
SELECT 'sat_person_profile' AS table_name,
       count(*) FILTER (WHERE effective_end_dt IS NOT NULL AND effective_start_dt >= effective_end_dt)
         AS start_after_or_equals_end,
       count(*) FILTER (WHERE effective_end_dt IS NOT NULL
                          AND effective_start_dt > effective_end_dt + INTERVAL 60 MINUTE)
         AS start_after_end_plus_1h,
       count(*) FILTER (WHERE effective_end_dt IS NOT NULL
                          AND effective_start_dt < effective_end_dt + INTERVAL 60 MINUTE)
         AS start_before_end_plus_1h,
       count(*) FILTER (WHERE effective_end_dt > TIMESTAMP '2027-01-01 00:00:00') AS end_in_future,
       count(*) FILTER (WHERE effective_start_dt > prev_end) AS gap_btw_start_and_prevend
FROM (SELECT *, lag(effective_end_dt) OVER (PARTITION BY h_person_sid, record_owner
        ORDER BY effective_start_dt NULLS FIRST, load_dt NULLS FIRST, effective_end_dt NULLS FIRST)
        AS prev_end FROM sat_person_profile)
UNION ALL
SELECT 'sat_person_address' AS table_name,
       count(*) FILTER (WHERE effective_end_dt IS NOT NULL AND effective_start_dt >= effective_end_dt)
         AS start_after_or_equals_end,
       count(*) FILTER (WHERE effective_end_dt IS NOT NULL
                          AND effective_start_dt > effective_end_dt + INTERVAL 60 MINUTE)
         AS start_after_end_plus_1h,
       count(*) FILTER (WHERE effective_end_dt IS NOT NULL
                          AND effective_start_dt < effective_end_dt + INTERVAL 60 MINUTE)
         AS start_before_end_plus_1h,
       count(*) FILTER (WHERE effective_end_dt > TIMESTAMP '2027-01-01 00:00:00') AS end_in_future,
       count(*) FILTER (WHERE effective_start_dt > prev_end) AS gap_btw_start_and_prevend
FROM (SELECT *, lag(effective_end_dt) OVER (PARTITION BY h_person_sid, record_source_person_address_id, record_owner
        ORDER BY effective_start_dt NULLS FIRST, load_dt NULLS FIRST, effective_end_dt NULLS FIRST)
        AS prev_end FROM sat_person_address)
UNION ALL
SELECT 'sat_person_condition' AS table_name,
       count(*) FILTER (WHERE effective_end_dt IS NOT NULL AND effective_start_dt >= effective_end_dt)
         AS start_after_or_equals_end,
       count(*) FILTER (WHERE effective_end_dt IS NOT NULL
                          AND effective_start_dt > effective_end_dt + INTERVAL 60 MINUTE)
         AS start_after_end_plus_1h,
       count(*) FILTER (WHERE effective_end_dt IS NOT NULL
                          AND effective_start_dt < effective_end_dt + INTERVAL 60 MINUTE)
         AS start_before_end_plus_1h,
       count(*) FILTER (WHERE effective_end_dt > TIMESTAMP '2027-01-01 00:00:00') AS end_in_future,
       count(*) FILTER (WHERE effective_start_dt > prev_end) AS gap_btw_start_and_prevend
FROM (SELECT *, lag(effective_end_dt) OVER (PARTITION BY h_person_condition_sid, record_owner
        ORDER BY effective_start_dt NULLS FIRST, load_dt NULLS FIRST, effective_end_dt NULLS FIRST)
        AS prev_end FROM sat_person_condition)
