SELECT
  launch_id,
  CASE WHEN regexp_matches(regexp_replace("date", '^\s+|\s+$', '', 'g'),
                           '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$')
       THEN TRY_CAST(replace(regexp_replace("date", '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS "date",
  CASE WHEN rocket IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE rocket END AS rocket,
  CASE WHEN operator IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE operator END AS operator,
  CASE WHEN rocket_era IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE rocket_era END AS rocket_era,
  CASE WHEN site_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE site_name END AS site_name,
  CASE WHEN mission_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE mission_name END AS mission_name,
  CASE WHEN isnan(payload_mass_kg) THEN NULL ELSE payload_mass_kg END AS payload_mass_kg,
  CASE WHEN isnan(launch_cost_m_usd) THEN NULL ELSE launch_cost_m_usd END AS launch_cost_m_usd,
  launch_success,
  CASE WHEN failure_mode IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE failure_mode END AS failure_mode,
  recorded_at
FROM launches
