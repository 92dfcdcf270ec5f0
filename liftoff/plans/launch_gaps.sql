-- uses: launches_typed
SELECT launch_id, rocket, "date", lag("date") OVER w AS previous_date,
  epoch_us("date" - lag("date") OVER w) / 86400000000.0 AS gap_days
FROM launches_typed WHERE "date" IS NOT NULL AND rocket IS NOT NULL
WINDOW w AS (PARTITION BY rocket ORDER BY "date", launch_id)
