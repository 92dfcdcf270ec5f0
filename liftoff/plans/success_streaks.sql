-- uses: launches_typed
, o AS (SELECT rocket, coalesce(launch_success = 1, false) AS ok,
   row_number() OVER (PARTITION BY rocket ORDER BY "date", launch_id, coalesce(launch_success = 1, false)) AS rn
   FROM launches_typed WHERE "date" IS NOT NULL AND rocket IS NOT NULL),
g AS (SELECT rocket, ok, rn, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (PARTITION BY rocket ORDER BY rn) AS grp FROM o),
r AS (SELECT rocket, grp, count(*) FILTER (WHERE ok) AS len, max(rn) AS last_rn FROM g GROUP BY rocket, grp),
t AS (SELECT rocket, count(*) AS launches, max(rn) AS last_rn FROM o GROUP BY rocket)
SELECT t.rocket, t.launches, (SELECT max(len) FROM r WHERE r.rocket = t.rocket) AS longest_streak,
  coalesce((SELECT len FROM r WHERE r.rocket = t.rocket AND r.last_rn = t.last_rn AND (SELECT ok FROM o WHERE o.rocket = t.rocket AND o.rn = t.last_rn)), 0) AS current_streak
FROM t
