WITH pk AS (SELECT DISTINCT env, table_name, column_name FROM catalog_key_usage
            WHERE constraint_type = 'PRIMARY KEY'),
c AS (SELECT c.env, c.table_name, c.column_name, c.ordinal_position, pk.column_name IS NOT NULL AS is_pk
      FROM catalog_columns c LEFT JOIN pk
        ON pk.env = c.env AND pk.table_name = c.table_name AND pk.column_name = c.column_name)
SELECT env, table_name,
       coalesce(list(column_name ORDER BY ordinal_position, column_name) FILTER (WHERE is_pk),
                []::VARCHAR[]) AS primary_keys,
       list(column_name ORDER BY ordinal_position, column_name) AS columns
FROM c GROUP BY env, table_name
