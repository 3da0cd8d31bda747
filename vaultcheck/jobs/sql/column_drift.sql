WITH both_tables AS (
  SELECT table_name FROM catalog_columns WHERE env = 'uat'
  INTERSECT SELECT table_name FROM catalog_columns WHERE env = 'prod'),
uc AS (SELECT DISTINCT table_name, column_name FROM catalog_columns WHERE env = 'uat'),
pc AS (SELECT DISTINCT table_name, column_name FROM catalog_columns WHERE env = 'prod'),
uk AS (SELECT table_name, list_sort(list(DISTINCT column_name)) AS k FROM catalog_key_usage
       WHERE env = 'uat' AND constraint_type = 'PRIMARY KEY' GROUP BY table_name),
pk AS (SELECT table_name, list_sort(list(DISTINCT column_name)) AS k FROM catalog_key_usage
       WHERE env = 'prod' AND constraint_type = 'PRIMARY KEY' GROUP BY table_name),
pairs AS (
  SELECT b.table_name,
         coalesce((SELECT list_sort(list(column_name)) FROM uc WHERE uc.table_name = b.table_name
                   AND column_name NOT IN (SELECT column_name FROM pc WHERE pc.table_name = b.table_name)),
                  []::VARCHAR[]) AS cols_only_in_uat,
         coalesce((SELECT list_sort(list(column_name)) FROM pc WHERE pc.table_name = b.table_name
                   AND column_name NOT IN (SELECT column_name FROM uc WHERE uc.table_name = b.table_name)),
                  []::VARCHAR[]) AS cols_only_in_prod,
         coalesce(uk.k, []::VARCHAR[]) AS uat_primary_keys,
         coalesce(pk.k, []::VARCHAR[]) AS prod_primary_keys
  FROM both_tables b LEFT JOIN uk ON uk.table_name = b.table_name
  LEFT JOIN pk ON pk.table_name = b.table_name)
SELECT table_name, cols_only_in_uat, cols_only_in_prod FROM pairs
WHERE len(cols_only_in_uat) > 0 OR len(cols_only_in_prod) > 0
