WITH k AS (SELECT DISTINCT rocket FROM rockets),
t AS (SELECT l.launch_id, l.recorded_at, list_sort(list_filter([
  CASE WHEN l."date" IS NULL OR regexp_replace(l."date", '^\s+|\s+$', '', 'g') = '' THEN 'missing_date' END,
  CASE WHEN NOT (l."date" IS NULL OR regexp_replace(l."date", '^\s+|\s+$', '', 'g') = '') AND NOT coalesce(regexp_matches(regexp_replace(l."date", '^\s+|\s+$', '', 'g'),
      '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$') AND TRY_CAST(replace(regexp_replace(l."date", '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_date' END,
  CASE WHEN l.launch_cost_m_usd < 0 THEN 'negative_cost' END,
  CASE WHEN l.payload_mass_kg <= 0 OR isnan(l.payload_mass_kg) THEN 'invalid_payload' END,
  CASE WHEN l.launch_success IS NULL THEN 'missing_flag' END,
  CASE WHEN k.rocket IS NULL THEN 'unknown_rocket' END], lambda x: x IS NOT NULL)) AS reasons
  FROM launches l LEFT JOIN k ON l.rocket = k.rocket)
SELECT * FROM t WHERE len(reasons) > 0
