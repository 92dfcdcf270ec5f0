-- uses: launches_typed, enhanced
SELECT rocket, count(*) AS launches, max(payload_to_leo_kg) AS payload_to_leo_kg,
  round(round(CAST(avg(payload_mass_kg) AS DECIMAL(38,12)), 9), 2)::DOUBLE AS avg_payload, round(round(CAST(avg(payload_utilization_pct) AS DECIMAL(38,12)), 9), 2)::DOUBLE AS avg_utilization_pct FROM enhanced GROUP BY rocket
