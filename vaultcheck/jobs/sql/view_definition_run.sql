WITH u AS (SELECT DISTINCT table_name,
                  regexp_replace(view_definition, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS d
           FROM catalog_views WHERE env = 'uat'),
p AS (SELECT DISTINCT table_name,
             regexp_replace(view_definition, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS d
      FROM catalog_views WHERE env = 'prod')
SELECT coalesce(u.table_name, p.table_name) AS view_name,
       CASE WHEN p.table_name IS NULL THEN 'missing_in_prod'
            WHEN u.table_name IS NULL THEN 'missing_in_uat' ELSE 'changed' END AS status,
       u.d AS uat_definition, p.d AS prod_definition
FROM u FULL OUTER JOIN p ON u.table_name = p.table_name
WHERE u.table_name IS NULL OR p.table_name IS NULL OR u.d <> p.d
