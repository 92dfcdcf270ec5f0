-- uses: launches_typed, enhanced
SELECT year("date")::INT AS year,
  count(*) FILTER (WHERE mission_outcome = 'Success') AS "Success",
  count(*) FILTER (WHERE mission_outcome = 'Partial Failure') AS "Partial_Failure",
  count(*) FILTER (WHERE mission_outcome = 'Failure') AS "Failure"
FROM enhanced WHERE "date" IS NOT NULL GROUP BY 1
