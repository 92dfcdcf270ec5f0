-- uses: launches_typed, enhanced
SELECT * FROM (VALUES
  ('launches', (SELECT count(*) FROM launches_typed)),
  ('rockets', (SELECT count(*) FROM rockets)),
  ('enhanced_launches', (SELECT count(*) FROM enhanced))
) t(table_name, "rows")
