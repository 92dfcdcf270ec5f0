-- uses: launches_typed
SELECT *, date_trunc('month', recorded_at)::DATE AS load_batch FROM launches_typed
