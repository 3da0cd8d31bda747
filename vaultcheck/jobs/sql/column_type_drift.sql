SELECT u.table_name, u.column_name, u.data_type AS uat_type, p.data_type AS prod_type
FROM catalog_columns u JOIN catalog_columns p
  ON u.table_name = p.table_name AND u.column_name = p.column_name
WHERE u.env = 'uat' AND p.env = 'prod' AND u.data_type <> p.data_type
