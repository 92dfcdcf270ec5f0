-- uses: launches_typed, enhanced
, s AS (SELECT rocket, list_sort(list(launch_cost_m_usd) FILTER (WHERE launch_cost_m_usd IS NOT NULL)) AS v,
   count(launch_cost_m_usd) AS n FROM enhanced WHERE rocket IS NOT NULL GROUP BY rocket HAVING count(launch_cost_m_usd) > 0),
q AS (SELECT rocket, CASE WHEN ((0.25 * (n - 1)) - floor((0.25 * (n - 1)))) = 0 THEN v[floor((0.25 * (n - 1)))::BIGINT + 1] WHEN ((0.25 * (n - 1)) - floor((0.25 * (n - 1)))) < 0.5 THEN v[floor((0.25 * (n - 1)))::BIGINT + 1] + (coalesce(v[floor((0.25 * (n - 1)))::BIGINT + 2], v[floor((0.25 * (n - 1)))::BIGINT + 1]) - v[floor((0.25 * (n - 1)))::BIGINT + 1]) * ((0.25 * (n - 1)) - floor((0.25 * (n - 1)))) ELSE coalesce(v[floor((0.25 * (n - 1)))::BIGINT + 2], v[floor((0.25 * (n - 1)))::BIGINT + 1]) - (coalesce(v[floor((0.25 * (n - 1)))::BIGINT + 2], v[floor((0.25 * (n - 1)))::BIGINT + 1]) - v[floor((0.25 * (n - 1)))::BIGINT + 1]) * (1 - ((0.25 * (n - 1)) - floor((0.25 * (n - 1))))) END AS q1, CASE WHEN ((0.75 * (n - 1)) - floor((0.75 * (n - 1)))) = 0 THEN v[floor((0.75 * (n - 1)))::BIGINT + 1] WHEN ((0.75 * (n - 1)) - floor((0.75 * (n - 1)))) < 0.5 THEN v[floor((0.75 * (n - 1)))::BIGINT + 1] + (coalesce(v[floor((0.75 * (n - 1)))::BIGINT + 2], v[floor((0.75 * (n - 1)))::BIGINT + 1]) - v[floor((0.75 * (n - 1)))::BIGINT + 1]) * ((0.75 * (n - 1)) - floor((0.75 * (n - 1)))) ELSE coalesce(v[floor((0.75 * (n - 1)))::BIGINT + 2], v[floor((0.75 * (n - 1)))::BIGINT + 1]) - (coalesce(v[floor((0.75 * (n - 1)))::BIGINT + 2], v[floor((0.75 * (n - 1)))::BIGINT + 1]) - v[floor((0.75 * (n - 1)))::BIGINT + 1]) * (1 - ((0.75 * (n - 1)) - floor((0.75 * (n - 1))))) END AS q3 FROM s)
SELECT e.launch_id, e.rocket, e.launch_cost_m_usd, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM enhanced e JOIN q ON e.rocket = q.rocket
WHERE e.launch_cost_m_usd < q1 - 1.5 * (q3 - q1) OR e.launch_cost_m_usd > q3 + 1.5 * (q3 - q1)
