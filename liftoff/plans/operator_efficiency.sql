-- uses: launches_typed, enhanced
SELECT operator, count(*) AS launches, round(round(CAST(avg(payload_utilization_pct) AS DECIMAL(38,12)), 9), 2)::DOUBLE AS avg_utilization_pct,
  round(round(CAST(avg(cost_per_kg_usd) AS DECIMAL(38,12)), 9), 2)::DOUBLE AS avg_cost_per_kg FROM enhanced GROUP BY operator
ORDER BY avg_utilization_pct DESC NULLS LAST, operator ASC NULLS FIRST
