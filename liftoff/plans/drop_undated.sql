-- uses: launches_typed
SELECT * FROM launches_typed WHERE "date" IS NOT NULL
