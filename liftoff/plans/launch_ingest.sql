-- uses: launches_typed
SELECT * FROM launches_typed
