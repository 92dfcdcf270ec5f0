SELECT (row_number() OVER (ORDER BY column_index))::INT AS position, column_name AS raw_name,
  replace(replace(replace(replace(trim(column_name), ' ', '_'), '(', ''), ')', ''), '.', '') AS normalized_name
FROM duckdb_columns() WHERE table_name = 'satellites'
