WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY h_person_sid, record_owner, effective_start_dt
    ORDER BY load_dt DESC NULLS LAST, hash_id DESC NULLS LAST, effective_end_dt DESC NULLS LAST) AS place
  FROM sat_person_profile WHERE effective_start_dt IS NOT NULL
), kept AS (
  SELECT *, lead(effective_start_dt) OVER (PARTITION BY h_person_sid, record_owner ORDER BY effective_start_dt) AS next_start
  FROM ranked WHERE place = 1
)
SELECT h_person_sid, record_owner, effective_start_dt,
  CASE WHEN next_start IS NOT NULL THEN next_start
       WHEN effective_end_dt > effective_start_dt AND effective_end_dt <= TIMESTAMP '2027-01-01' THEN effective_end_dt
  END AS effective_end_dt, load_dt, hash_id
FROM kept
