-- uses: launches_typed, enhanced
SELECT rocket_era, year("date")::INT AS year, count(*) AS launches, count(launch_cost_m_usd) AS costed,
  round(round(CAST(avg(launch_cost_m_usd) AS DECIMAL(38,12)), 9), 2)::DOUBLE AS avg_cost_musd, (list_sort(list(launch_cost_m_usd) FILTER (WHERE launch_cost_m_usd IS NOT NULL))[(count(launch_cost_m_usd) + 1) // 2] + list_sort(list(launch_cost_m_usd) FILTER (WHERE launch_cost_m_usd IS NOT NULL))[count(launch_cost_m_usd) // 2 + 1]) / 2.0 AS median_cost_musd
FROM enhanced WHERE "date" IS NOT NULL GROUP BY rocket_era, year("date")
