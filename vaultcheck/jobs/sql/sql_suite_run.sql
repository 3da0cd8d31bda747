-- Three cases in two environments; uat has no condition tables, and no environment has the mistyped column.
WITH s AS (
    SELECT 'prod' AS env, 'females' AS test_name, struct_pack(a := id, b := '') AS v FROM src_person WHERE current_gender = 'F'
    UNION ALL
    SELECT 'uat', 'females', struct_pack(a := id, b := '') FROM uat_src_person WHERE current_gender = 'F'
    UNION ALL
    SELECT 'prod', 'conditions', struct_pack(a := id, b := name) FROM src_condition),
t AS (
    SELECT 'prod' AS env, 'females' AS test_name, struct_pack(a := record_source_person_id, b := '') AS v FROM sat_person_profile
    WHERE record_source = 'epitrax' AND current_gender = 'Female' AND effective_end_dt IS NULL
    UNION ALL
    SELECT 'uat', 'females', struct_pack(a := record_source_person_id, b := '') FROM uat_sat_person_profile
    WHERE record_source = 'epitrax' AND current_gender = 'Female' AND effective_end_dt IS NULL
    UNION ALL
    SELECT 'prod', 'conditions', struct_pack(a := record_source_condition_id, b := condition_name) FROM sat_condition
    WHERE effective_end_dt IS NULL),
per_value AS (
    SELECT env, test_name, v, SUM(s) AS s, SUM(t) AS t
    FROM (SELECT *, 1 AS s, 0 AS t FROM s UNION ALL SELECT *, 0, 1 FROM t) GROUP BY env, test_name, v),
counted AS (
    SELECT env, test_name, SUM(s)::BIGINT AS source_cnt, SUM(t)::BIGINT AS target_cnt,
           SUM(GREATEST(s - t, 0))::BIGINT AS rows_diff_values_cnt, SUM(GREATEST(t - s, 0))::BIGINT AS target_only_cnt
    FROM per_value GROUP BY env, test_name)
SELECT env, test_name, CASE WHEN test_name = 'mistyped' OR (env = 'uat' AND test_name = 'conditions') THEN 'error' ELSE 'ok' END AS status,
       source_cnt, target_cnt, rows_diff_values_cnt, target_only_cnt
FROM (VALUES ('uat'), ('prod')) AS e(env) CROSS JOIN (VALUES ('females'), ('conditions'), ('mistyped')) AS n(test_name)
LEFT JOIN counted USING (env, test_name)
