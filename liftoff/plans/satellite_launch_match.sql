-- uses: launches_typed
, s AS (SELECT satellite_id, launch_vehicle,
   CASE WHEN regexp_matches(regexp_replace(date_of_launch, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
        THEN TRY_CAST(regexp_replace(date_of_launch, '^\s+|\s+$', '', 'g') AS DATE) END AS d FROM satellites)
SELECT s.satellite_id, count(DISTINCT l.launch_id) AS matches, min(l.launch_id) AS launch_id
FROM s LEFT JOIN launches_typed l ON l.rocket = s.launch_vehicle AND CAST(l."date" AS DATE) = s.d
GROUP BY s.satellite_id
