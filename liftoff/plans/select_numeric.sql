-- uses: launches_typed, enhanced
SELECT launch_id, payload_mass_kg, launch_cost_m_usd, launch_success, payload_to_leo_kg, cost_per_kg_usd, payload_utilization_pct FROM enhanced
