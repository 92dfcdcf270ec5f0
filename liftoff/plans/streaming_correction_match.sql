WITH c AS (SELECT DISTINCT correction_id, launch_id, corrected_at FROM launch_corrections),
r AS (SELECT launch_id, min(recorded_at) AS first FROM launches GROUP BY 1),
m AS (SELECT c.*, CASE WHEN first <= corrected_at + INTERVAL 168 HOUR THEN first END AS first_recorded_at FROM c LEFT JOIN r USING (launch_id))
SELECT correction_id, launch_id, corrected_at, first_recorded_at IS NOT NULL AS matched, first_recorded_at,
  coalesce(greatest(corrected_at, CASE WHEN first_recorded_at IS NOT NULL THEN first_recorded_at END), corrected_at) + CASE WHEN first_recorded_at IS NULL THEN INTERVAL 168 HOUR ELSE INTERVAL 0 HOUR END AS decided_at
FROM m
