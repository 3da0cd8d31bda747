WITH t AS (SELECT DISTINCT env, table_name FROM catalog_columns),
k AS (SELECT env, table_name, list(column_name ORDER BY ordinal_position, column_name) AS pk_cols
      FROM catalog_key_usage WHERE constraint_type = 'PRIMARY KEY' GROUP BY env, table_name)
SELECT t.env, t.table_name, coalesce(k.pk_cols, []::VARCHAR[]) AS pk_cols
FROM t LEFT JOIN k ON k.env = t.env AND k.table_name = t.table_name
