-- uses: launches_typed
, f AS (SELECT lower(regexp_replace(rocket, '^\s+|\s+$', '', 'g')) AS v, launch_id, min("date") AS d, max(launch_success) AS ok
  FROM launches_typed WHERE "date" IS NOT NULL AND rocket IS NOT NULL AND launch_success IS NOT NULL GROUP BY ALL),
n AS (SELECT v, ok, row_number() OVER (PARTITION BY v ORDER BY d, launch_id) AS no FROM f),
e AS (SELECT v, coalesce(min(no) FILTER (WHERE ok = 0), max(no)) AS last, bool_or(ok = 0) AS failed FROM n GROUP BY v),
p AS (SELECT last AS flight, count(*) FILTER (WHERE failed) AS failures, (SELECT count(*) FROM e o WHERE o.last >= e.last) AS at_risk FROM e GROUP BY last)
SELECT flight, at_risk, failures, product(1 - failures / at_risk) OVER (ORDER BY flight) AS failure_free FROM p WHERE failures > 0
