WITH s AS (SELECT id AS record_source_condition_id, name AS condition_name, cdc_code,
                  contact_lead_in, active, code AS condition_code, mdro
           FROM src_condition WHERE coordinator_id IS NOT NULL),
t AS (SELECT record_source_condition_id, condition_name, cdc_code, contact_lead_in, active,
             condition_code, mdro
      FROM sat_condition WHERE record_source = 'epitrax' AND effective_end_dt IS NULL),
a AS (SELECT record_source_condition_id, count(*) AS n, any_value(condition_name) AS condition_name,
             any_value(cdc_code) AS cdc_code, any_value(contact_lead_in) AS contact_lead_in,
             any_value(active) AS active, any_value(condition_code) AS condition_code,
             any_value(mdro) AS mdro
      FROM s GROUP BY 1),
b AS (SELECT record_source_condition_id, count(*) AS n, any_value(condition_name) AS condition_name,
             any_value(cdc_code) AS cdc_code, any_value(contact_lead_in) AS contact_lead_in,
             any_value(active) AS active, any_value(condition_code) AS condition_code,
             any_value(mdro) AS mdro
      FROM t GROUP BY 1),
k AS (
  SELECT coalesce(a.record_source_condition_id, b.record_source_condition_id)
           AS record_source_condition_id,
         coalesce(a.n, 0) AS source_n, coalesce(b.n, 0) AS target_n,
         list_filter([
           CASE WHEN a.active IS DISTINCT FROM b.active THEN 'active' END,
           CASE WHEN a.cdc_code IS DISTINCT FROM b.cdc_code THEN 'cdc_code' END,
           CASE WHEN a.condition_code IS DISTINCT FROM b.condition_code THEN 'condition_code' END,
           CASE WHEN a.condition_name IS DISTINCT FROM b.condition_name THEN 'condition_name' END,
           CASE WHEN a.contact_lead_in IS DISTINCT FROM b.contact_lead_in THEN 'contact_lead_in' END,
           CASE WHEN a.mdro IS DISTINCT FROM b.mdro THEN 'mdro' END], lambda x: x IS NOT NULL) AS diffs
  FROM a FULL OUTER JOIN b
    ON a.record_source_condition_id IS NOT DISTINCT FROM b.record_source_condition_id),
st AS (SELECT *, CASE WHEN target_n = 0 THEN 'missing' WHEN source_n = 0 THEN 'extra'
                      WHEN source_n > 1 OR target_n > 1 THEN 'duplicate'
                      WHEN len(diffs) > 0 THEN 'changed' ELSE 'clean' END AS status FROM k)
SELECT record_source_condition_id, status,
       CASE WHEN status = 'changed' THEN diffs END AS changed_columns,
       source_n::BIGINT AS source_n, target_n::BIGINT AS target_n
FROM st WHERE status <> 'clean'
