-- uses: launches_typed, enhanced
SELECT (3 - (grouping(rocket_era) + grouping(operator) + grouping(rocket)))::INT AS level, rocket_era, operator, rocket,
  count(*) AS launches, round(round(CAST(avg(launch_success) * 100 AS DECIMAL(38,12)), 9), 2)::DOUBLE AS success_rate, round(round(CAST(avg(launch_cost_m_usd) AS DECIMAL(38,12)), 9), 2)::DOUBLE AS avg_cost_musd
FROM enhanced GROUP BY ROLLUP (rocket_era, operator, rocket)
