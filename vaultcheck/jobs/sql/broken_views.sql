WITH named AS (
  SELECT DISTINCT env, table_name AS view_name, regexp_extract(u, '`raw_vault\.(\w+)`', 1) AS vault_table,
    lower(regexp_extract(u, '`\s*(?:(?i:as)\s+)?(\w+)$', 1)) AS alias
  FROM (SELECT env, table_name, unnest(regexp_extract_all(view_definition, '`raw_vault\.\w+`(?:\s*(?:(?i:as)\s+)?\w+)?')) AS u
        FROM catalog_views)
), used AS (
  SELECT DISTINCT env, table_name AS view_name, lower(split_part(u, '.', 1)) AS alias, lower(split_part(u, '.', 2)) AS column_name
  FROM (SELECT env, table_name, unnest(regexp_extract_all(regexp_replace(view_definition, '`[^`]*`', ' ', 'g'), '\w+\.\w+')) AS u
        FROM catalog_views)
)
SELECT DISTINCT env, view_name, vault_table AS table_name, NULL::VARCHAR AS column_name
FROM named WHERE (env, vault_table) NOT IN (SELECT (env, table_name) FROM catalog_columns)
UNION ALL
SELECT DISTINCT env, view_name, vault_table, column_name
FROM named JOIN used USING (env, view_name, alias)
WHERE (env, vault_table) IN (SELECT (env, table_name) FROM catalog_columns)
  AND (env, vault_table, column_name) NOT IN (SELECT (env, table_name, lower(column_name)) FROM catalog_columns)
