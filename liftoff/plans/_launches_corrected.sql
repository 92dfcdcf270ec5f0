WITH c AS (SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM launch_corrections),
del AS (SELECT DISTINCT launch_id FROM c WHERE act = 'delete'),
u AS (SELECT launch_id,
  arg_max(launch_cost_m_usd, (corrected_at, correction_id)) FILTER (WHERE act = 'update' AND launch_cost_m_usd IS NOT NULL) AS cost,
  arg_max(payload_mass_kg, (corrected_at, correction_id)) FILTER (WHERE act = 'update' AND payload_mass_kg IS NOT NULL) AS mass,
  arg_max(launch_success, (corrected_at, correction_id)) FILTER (WHERE act = 'update' AND launch_success IS NOT NULL) AS ok,
  arg_max(failure_mode, (corrected_at, correction_id)) FILTER (WHERE act = 'update' AND failure_mode IS NOT NULL) AS fm
  FROM c GROUP BY launch_id)
SELECT l.launch_id, l."date", l.rocket, l.operator, l.rocket_era, l.site_name, l.mission_name,
  coalesce(u.mass, l.payload_mass_kg) AS payload_mass_kg, coalesce(u.cost, l.launch_cost_m_usd) AS launch_cost_m_usd,
  coalesce(u.ok, l.launch_success) AS launch_success, coalesce(u.fm, l.failure_mode) AS failure_mode, l.recorded_at
FROM launches_typed l LEFT JOIN u ON l.launch_id = u.launch_id
WHERE l.launch_id NOT IN (SELECT launch_id FROM del)
