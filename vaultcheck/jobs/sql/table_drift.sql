WITH u AS (SELECT DISTINCT table_name FROM catalog_columns WHERE env = 'uat'),
p AS (SELECT DISTINCT table_name FROM catalog_columns WHERE env = 'prod')
SELECT coalesce(u.table_name, p.table_name) AS table_name,
       CASE WHEN u.table_name IS NULL THEN 'No' ELSE 'Yes' END AS present_in_uat,
       CASE WHEN p.table_name IS NULL THEN 'No' ELSE 'Yes' END AS present_in_prod
FROM u FULL OUTER JOIN p ON u.table_name = p.table_name
WHERE u.table_name IS NULL OR p.table_name IS NULL
