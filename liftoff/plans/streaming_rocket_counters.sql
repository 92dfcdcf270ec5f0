-- uses: launches_typed
SELECT rocket, count(*) AS launches, count(*) FILTER (WHERE launch_success = 1) AS successes,
  count(*) FILTER (WHERE launch_success = 0) AS failures, max(recorded_at) AS last_recorded_at
FROM launches_typed WHERE rocket IS NOT NULL GROUP BY rocket
