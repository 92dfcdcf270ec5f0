-- uses: launches_typed, enhanced
SELECT launch_success, count(*) AS launches, round(round(CAST(count(*) * 100.0 / (SELECT count(*) FROM enhanced) AS DECIMAL(38,12)), 9), 2)::DOUBLE AS percentage
FROM enhanced GROUP BY launch_success
