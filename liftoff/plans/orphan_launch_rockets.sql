-- uses: launches_typed
, o AS (SELECT rocket, count(*) AS launches FROM launches_typed l
   WHERE rocket IS NULL OR NOT EXISTS (SELECT 1 FROM rockets r WHERE r.rocket = l.rocket) GROUP BY rocket)
SELECT o.rocket, o.launches, (SELECT min(r.rocket) FROM rockets r
  WHERE lower(regexp_replace(r.rocket, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(o.rocket, '^\s+|\s+$', '', 'g'))) AS suggested_match
FROM o
