-- uses: launches_typed
, f AS (SELECT lower(regexp_replace(rocket, '^\s+|\s+$', '', 'g')) AS v, launch_id, min("date") AS d, max(launch_success) AS ok
  FROM launches_typed WHERE "date" IS NOT NULL AND rocket IS NOT NULL GROUP BY ALL),
s AS (SELECT satellite_id, lower(regexp_replace(launch_vehicle, '^\s+|\s+$', '', 'g')) AS v,
  CASE WHEN regexp_matches(regexp_replace(date_of_launch, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN TRY_CAST(regexp_replace(date_of_launch, '^\s+|\s+$', '', 'g') AS DATE) END::TIMESTAMP AS d FROM satellites)
SELECT s.satellite_id, count(f.launch_id) AS earlier_flights, avg(f.ok) * 100 AS success_rate,
  arg_max(f.launch_id, (f.d, f.launch_id)) AS last_launch_id, max(f.d) AS last_date,
  (max({'d': f.d, 'i': f.launch_id, 'ok': f.ok}) FILTER (WHERE f.launch_id IS NOT NULL)).ok AS last_success,
  (epoch_us(any_value(s.d)) - epoch_us(max(f.d))) / 86400000000.0 AS days_since
FROM s LEFT JOIN f ON f.v = s.v AND f.d < s.d GROUP BY s.satellite_id
