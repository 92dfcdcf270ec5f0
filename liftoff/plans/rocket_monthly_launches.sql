-- uses: launches_typed, enhanced
, m AS (SELECT rocket, date_trunc('month', "date")::DATE AS mo, count(*) AS n FROM enhanced
  WHERE "date" IS NOT NULL AND rocket IS NOT NULL GROUP BY 1, 2),
b AS (SELECT rocket, min(mo) AS lo, max(mo) AS hi FROM m GROUP BY rocket),
spine AS (SELECT rocket, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS mo FROM b)
SELECT spine.rocket, last_day(spine.mo) AS "date", coalesce(m.n, 0) AS launches FROM spine LEFT JOIN m USING (rocket, mo)
