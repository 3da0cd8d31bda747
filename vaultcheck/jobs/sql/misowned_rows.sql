WITH holders AS (
  SELECT h_person_sid, list_sort(list(DISTINCT record_owner)) AS holding_owners
  FROM sat_person_profile GROUP BY h_person_sid),
r AS (
  SELECT 'sat_person_address' AS table_name, h_person_sid, record_owner FROM sat_person_address
  UNION ALL
  SELECT 'link_person_condition', h_person_sid, record_owner FROM link_person_condition)
SELECT r.table_name, r.h_person_sid, r.record_owner, h.holding_owners, count(*) AS row_cnt
FROM r JOIN holders h ON h.h_person_sid = r.h_person_sid
WHERE NOT list_contains(h.holding_owners, r.record_owner)
GROUP BY r.table_name, r.h_person_sid, r.record_owner, h.holding_owners
