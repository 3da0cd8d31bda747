SELECT CAST(load_dt AS DATE) AS load_date, record_source, record_owner, count(*) AS rows_loaded
FROM sat_person_profile GROUP BY ALL
