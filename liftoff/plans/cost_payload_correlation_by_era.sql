-- uses: launches_typed
SELECT rocket_era, count(*) FILTER (WHERE launch_cost_m_usd IS NOT NULL AND payload_mass_kg IS NOT NULL) AS pairs,
  CASE WHEN regr_count(launch_cost_m_usd, payload_mass_kg) >= 2 AND regr_sxx(launch_cost_m_usd, payload_mass_kg) > 0
        AND regr_syy(launch_cost_m_usd, payload_mass_kg) > 0 THEN corr(launch_cost_m_usd, payload_mass_kg) END AS correlation
FROM launches_typed GROUP BY rocket_era
