-- uses: launches_typed
, d AS (SELECT * FROM launches_typed WHERE "date" IS NOT NULL),
s AS (SELECT d.launch_id, d."date", d.recorded_at,
  (SELECT max(e."date") FROM d e WHERE e.recorded_at < d.recorded_at) AS seen_max FROM d)
SELECT launch_id, "date", recorded_at, seen_max, epoch_us(seen_max - "date") / 86400000000.0 AS lag_days
FROM s WHERE seen_max IS NOT NULL AND "date" < seen_max - INTERVAL 30 DAY
