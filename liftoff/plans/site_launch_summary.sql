-- uses: launches_typed
, p AS (SELECT site_name, count(*) AS n, round(round(CAST(avg(launch_success) * 100 AS DECIMAL(38,12)), 9), 2)::DOUBLE AS sr,
   min(year("date"))::INT AS fy, max(year("date"))::INT AS ly FROM launches_typed GROUP BY site_name)
SELECT s.site_name, s.country, CASE WHEN isnan(s.latitude) THEN NULL ELSE s.latitude END AS latitude,
  CASE WHEN isnan(s.longitude) THEN NULL ELSE s.longitude END AS longitude,
  coalesce(p.n, 0) AS launches, p.sr AS success_rate, p.fy AS first_year, p.ly AS last_year
FROM launch_sites s LEFT JOIN p ON s.site_name = p.site_name
