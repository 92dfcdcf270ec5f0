-- uses: launches_typed, enhanced
SELECT year, rank, rocket, launches FROM (
  SELECT year("date")::INT AS year, rocket, count(*) AS launches,
         row_number() OVER (PARTITION BY year("date") ORDER BY count(*) DESC, rocket ASC)::INT AS rank
  FROM enhanced WHERE "date" IS NOT NULL AND rocket IS NOT NULL GROUP BY year("date"), rocket) WHERE rank <= 3
