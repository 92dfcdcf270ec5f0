-- uses: launches_typed, enhanced
SELECT launch_id, rocket, "date", payload_mass_kg, payload_to_leo_kg, payload_utilization_pct
FROM enhanced WHERE payload_utilization_pct > 100
