-- uses: launches_typed
SELECT date_trunc('month', "date")::DATE AS month, count(*) AS launches
FROM launches_typed WHERE "date" IS NOT NULL GROUP BY 1
