-- uses: launches_typed
, p AS (SELECT rocket, count(*) AS n, min(year("date"))::INT AS fy, max(year("date"))::INT AS ly FROM launches_typed GROUP BY rocket)
SELECT r.rocket, r.first_flight, r.launches_total, coalesce(p.n, 0) AS observed_launches, p.fy AS first_observed_year,
  p.ly AS last_observed_year, p.fy < r.first_flight AS early_record
FROM rockets r LEFT JOIN p ON r.rocket = p.rocket
