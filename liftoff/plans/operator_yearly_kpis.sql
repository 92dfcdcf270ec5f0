-- uses: launches_typed, enhanced
SELECT operator, year("date")::INT AS year, count(*) AS launches, round(round(CAST(avg(launch_success) * 100 AS DECIMAL(38,12)), 9), 2)::DOUBLE AS success_rate,
  round(round(CAST(avg(launch_cost_m_usd) AS DECIMAL(38,12)), 9), 2)::DOUBLE AS avg_cost_musd, round(round(CAST(avg(payload_utilization_pct) AS DECIMAL(38,12)), 9), 2)::DOUBLE AS avg_utilization_pct
FROM enhanced WHERE "date" IS NOT NULL GROUP BY operator, year("date")
