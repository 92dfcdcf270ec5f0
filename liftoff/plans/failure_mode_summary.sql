-- uses: launches_typed, enhanced
SELECT lower(regexp_replace(regexp_replace(failure_mode, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS failure_key,
  count(*) AS failures,
  coalesce(contains(lower(regexp_replace(regexp_replace(failure_mode, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), 'partial'), false) AS partial,
  count(DISTINCT rocket) AS rockets
FROM enhanced WHERE mission_outcome <> 'Success' GROUP BY 1, 3
