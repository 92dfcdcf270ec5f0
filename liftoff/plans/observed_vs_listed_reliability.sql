-- uses: launches_typed
, p AS (SELECT rocket, count(*) AS n, avg(launch_success) * 100 AS obs FROM launches_typed GROUP BY rocket)
SELECT r.rocket, CASE WHEN isnan(r.historical_success_rate) THEN NULL ELSE r.historical_success_rate END * 100 AS listed_rate,
  p.n AS launches, p.obs AS observed_rate, p.obs - CASE WHEN isnan(r.historical_success_rate) THEN NULL ELSE r.historical_success_rate END * 100 AS difference
FROM rockets r JOIN p ON r.rocket = p.rocket
