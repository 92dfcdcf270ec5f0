-- uses: launches_typed
, p AS (SELECT rocket, count(launch_cost_m_usd) AS n, (list_sort(list(launch_cost_m_usd) FILTER (WHERE launch_cost_m_usd IS NOT NULL))[(count(launch_cost_m_usd) + 1) // 2] + list_sort(list(launch_cost_m_usd) FILTER (WHERE launch_cost_m_usd IS NOT NULL))[count(launch_cost_m_usd) // 2 + 1]) / 2.0 AS med FROM launches_typed
   WHERE launch_cost_m_usd IS NOT NULL GROUP BY rocket)
SELECT r.rocket, r.launch_cost_m_usd_2024 AS list_price, coalesce(p.n, 0) AS reported, p.med AS median_cost,
  p.med / r.launch_cost_m_usd_2024 AS ratio
FROM rockets r LEFT JOIN p ON r.rocket = p.rocket WHERE r.launch_cost_m_usd_2024 > 0
