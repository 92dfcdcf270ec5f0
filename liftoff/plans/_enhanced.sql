WITH j AS (
  SELECT l.*, r.payload_to_leo_kg,
         coalesce(l.failure_mode, 'None - Successful Launch') AS fm
  FROM launches_typed l LEFT JOIN rockets r ON l.rocket = r.rocket
), m1 AS (
  SELECT rocket AS k, (list_sort(list(launch_cost_m_usd) FILTER (WHERE launch_cost_m_usd IS NOT NULL))[(count(launch_cost_m_usd) + 1) // 2] + list_sort(list(launch_cost_m_usd) FILTER (WHERE launch_cost_m_usd IS NOT NULL))[count(launch_cost_m_usd) // 2 + 1]) / 2.0 AS m FROM j WHERE rocket IS NOT NULL GROUP BY rocket
), s1 AS (
  SELECT j.* REPLACE (coalesce(j.launch_cost_m_usd, m1.m) AS launch_cost_m_usd) FROM j LEFT JOIN m1 ON j.rocket = m1.k
), m2 AS (
  SELECT operator AS k, (list_sort(list(launch_cost_m_usd) FILTER (WHERE launch_cost_m_usd IS NOT NULL))[(count(launch_cost_m_usd) + 1) // 2] + list_sort(list(launch_cost_m_usd) FILTER (WHERE launch_cost_m_usd IS NOT NULL))[count(launch_cost_m_usd) // 2 + 1]) / 2.0 AS m FROM s1 WHERE operator IS NOT NULL GROUP BY operator
), s2 AS (
  SELECT s1.* REPLACE (coalesce(s1.launch_cost_m_usd, m2.m) AS launch_cost_m_usd) FROM s1 LEFT JOIN m2 ON s1.operator = m2.k
), m3 AS (
  SELECT rocket_era AS k, (list_sort(list(launch_cost_m_usd) FILTER (WHERE launch_cost_m_usd IS NOT NULL))[(count(launch_cost_m_usd) + 1) // 2] + list_sort(list(launch_cost_m_usd) FILTER (WHERE launch_cost_m_usd IS NOT NULL))[count(launch_cost_m_usd) // 2 + 1]) / 2.0 AS m FROM s2 WHERE rocket_era IS NOT NULL GROUP BY rocket_era
), s3 AS (
  SELECT s2.* REPLACE (coalesce(s2.launch_cost_m_usd, m3.m) AS launch_cost_m_usd) FROM s2 LEFT JOIN m3 ON s2.rocket_era = m3.k
)
SELECT launch_id, "date", rocket, operator, rocket_era, site_name, mission_name, payload_mass_kg,
       launch_cost_m_usd, launch_success, fm AS failure_mode, recorded_at, payload_to_leo_kg,
       CASE WHEN payload_mass_kg > 0 THEN launch_cost_m_usd * 1000000.0 / payload_mass_kg END AS cost_per_kg_usd,
       CASE WHEN payload_to_leo_kg > 0 THEN payload_mass_kg / payload_to_leo_kg * 100.0 END AS payload_utilization_pct,
       CASE WHEN launch_success = 1 THEN 'Success'
            WHEN lower(fm) LIKE '%partial%' THEN 'Partial Failure'
            ELSE 'Failure' END AS mission_outcome
FROM s3
