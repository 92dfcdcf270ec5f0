WITH r AS (SELECT satellite_id, CASE WHEN isnan(perigee_km) THEN NULL ELSE perigee_km END AS p, CASE WHEN isnan(apogee_km) THEN NULL ELSE apogee_km END AS a FROM satellites),
k AS (SELECT satellite_id, CASE WHEN a IS NOT NULL AND p IS NOT NULL THEN least(p, a) END AS low_km, CASE WHEN a IS NOT NULL AND p IS NOT NULL THEN greatest(p, a) END AS high_km FROM r)
SELECT satellite_id, low_km, high_km, CASE WHEN low_km IS NOT NULL THEN
  (SELECT count(*) FROM k o WHERE o.low_km <= k.high_km AND o.high_km >= k.low_km) - 1 END AS others FROM k
