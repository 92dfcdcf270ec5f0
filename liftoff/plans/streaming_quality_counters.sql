SELECT CAST(recorded_at AS DATE) AS arrival_day, count(*) AS "rows",
  count(*) FILTER (WHERE regexp_replace(coalesce("date", ''), '^\s+|\s+$', '', 'g') <> ''
    AND NOT coalesce(regexp_matches(regexp_replace("date", '^\s+|\s+$', '', 'g'),
      '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$')
      AND TRY_CAST(replace(regexp_replace("date", '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS bad_dates,
  count(*) FILTER (WHERE launch_cost_m_usd IS NULL OR isnan(launch_cost_m_usd)) AS missing_costs,
  count(*) FILTER (WHERE payload_mass_kg <= 0 OR isnan(payload_mass_kg)) AS invalid_payloads,
  count(*) FILTER (WHERE launch_success IS NULL) AS missing_flags
FROM launches GROUP BY 1
