-- uses: launches_typed, enhanced
SELECT count(*) FILTER (WHERE l.launch_cost_m_usd IS NULL) AS missing_before,
  count(*) FILTER (WHERE l.launch_cost_m_usd IS NULL) - (SELECT count(*) FILTER (WHERE launch_cost_m_usd IS NULL) FROM enhanced) AS imputed,
  (SELECT count(*) FILTER (WHERE launch_cost_m_usd IS NULL) FROM enhanced) AS unresolved
FROM launches_typed l LEFT JOIN rockets r ON l.rocket = r.rocket
