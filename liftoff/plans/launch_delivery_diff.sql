-- uses: launches_typed, launches_corrected
, o AS (SELECT * FROM launches_typed WHERE recorded_at < '2024-01-01'),
gone AS (SELECT launch_id, count(*) AS n FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM launches_corrected) GROUP BY 1),
come AS (SELECT launch_id, count(*) AS n FROM (SELECT * FROM launches_corrected EXCEPT ALL SELECT * FROM o) GROUP BY 1),
k AS (SELECT launch_id, coalesce(gone.n, 0) AS old_rows, coalesce(come.n, 0) AS new_rows,
  CASE WHEN launch_id NOT IN (SELECT launch_id FROM o) THEN 'added'
       WHEN launch_id NOT IN (SELECT launch_id FROM launches_corrected) THEN 'removed' ELSE 'changed' END AS change
  FROM gone FULL JOIN come USING (launch_id)),
v AS (SELECT launch_id, version, unnest([{'c': 'date', 'x': "date"::VARCHAR},
  {'c': 'rocket', 'x': "rocket"::VARCHAR},
  {'c': 'operator', 'x': "operator"::VARCHAR},
  {'c': 'rocket_era', 'x': "rocket_era"::VARCHAR},
  {'c': 'site_name', 'x': "site_name"::VARCHAR},
  {'c': 'mission_name', 'x': "mission_name"::VARCHAR},
  {'c': 'payload_mass_kg', 'x': "payload_mass_kg"::VARCHAR},
  {'c': 'launch_cost_m_usd', 'x': "launch_cost_m_usd"::VARCHAR},
  {'c': 'launch_success', 'x': "launch_success"::VARCHAR},
  {'c': 'failure_mode', 'x': "failure_mode"::VARCHAR},
  {'c': 'recorded_at', 'x': "recorded_at"::VARCHAR}]) AS cell
  FROM (SELECT 1 AS version, * FROM o UNION ALL SELECT 2, * FROM launches_corrected)),
one_sided AS (SELECT launch_id, cell.c AS c FROM v GROUP BY launch_id, cell HAVING count(DISTINCT version) = 1)
SELECT k.launch_id, change, old_rows, new_rows,
  CASE WHEN change = 'changed' THEN coalesce(list_sort((SELECT list(DISTINCT c) FROM one_sided s WHERE s.launch_id = k.launch_id)), []) ELSE [] END AS changed_columns
FROM k
