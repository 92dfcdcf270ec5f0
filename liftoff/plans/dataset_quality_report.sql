-- uses: launches_typed
, per AS (
  SELECT 'launches' AS dataset, (count(*) FILTER (WHERE "launch_id" IS NULL) + count(*) FILTER (WHERE "date" IS NULL) + count(*) FILTER (WHERE "rocket" IS NULL) + count(*) FILTER (WHERE "operator" IS NULL) + count(*) FILTER (WHERE "rocket_era" IS NULL) + count(*) FILTER (WHERE "site_name" IS NULL) + count(*) FILTER (WHERE "mission_name" IS NULL) + count(*) FILTER (WHERE "payload_mass_kg" IS NULL OR isnan("payload_mass_kg")) + count(*) FILTER (WHERE "launch_cost_m_usd" IS NULL OR isnan("launch_cost_m_usd")) + count(*) FILTER (WHERE "launch_success" IS NULL) + count(*) FILTER (WHERE "failure_mode" IS NULL) + count(*) FILTER (WHERE "recorded_at" IS NULL))::BIGINT AS m0,
    (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM launches_typed)))::BIGINT AS m1,
    (count(*) FILTER (WHERE launch_cost_m_usd < 0))::BIGINT AS m2, (count(*) FILTER (WHERE payload_mass_kg <= 0))::BIGINT AS m3 FROM launches_typed
  UNION ALL
  SELECT 'rockets' AS dataset, (count(*) FILTER (WHERE "rocket" IS NULL) + count(*) FILTER (WHERE "country" IS NULL) + count(*) FILTER (WHERE "operator" IS NULL) + count(*) FILTER (WHERE "first_flight" IS NULL) + count(*) FILTER (WHERE "payload_to_leo_kg" IS NULL) + count(*) FILTER (WHERE "payload_to_gto_kg" IS NULL) + count(*) FILTER (WHERE "historical_success_rate" IS NULL OR isnan("historical_success_rate")) + count(*) FILTER (WHERE "era" IS NULL) + count(*) FILTER (WHERE "rocket_type" IS NULL) + count(*) FILTER (WHERE "launch_cost_m_usd_2024" IS NULL OR isnan("launch_cost_m_usd_2024")) + count(*) FILTER (WHERE "cost_per_kg_usd" IS NULL OR isnan("cost_per_kg_usd")) + count(*) FILTER (WHERE "reusable" IS NULL) + count(*) FILTER (WHERE "first_stage_engines" IS NULL) + count(*) FILTER (WHERE "propellant" IS NULL) + count(*) FILTER (WHERE "height_m" IS NULL OR isnan("height_m")) + count(*) FILTER (WHERE "mass_tonnes" IS NULL OR isnan("mass_tonnes")) + count(*) FILTER (WHERE "launches_total" IS NULL) + count(*) FILTER (WHERE "status_2024" IS NULL))::BIGINT AS m0,
    (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rockets)))::BIGINT AS m1,
    (0)::BIGINT AS m2, (0)::BIGINT AS m3 FROM rockets
  UNION ALL
  SELECT 'launch_sites' AS dataset, (count(*) FILTER (WHERE "site_name" IS NULL) + count(*) FILTER (WHERE "country" IS NULL) + count(*) FILTER (WHERE "latitude" IS NULL OR isnan("latitude")) + count(*) FILTER (WHERE "longitude" IS NULL OR isnan("longitude")) + count(*) FILTER (WHERE "operator" IS NULL) + count(*) FILTER (WHERE "active_from" IS NULL) + count(*) FILTER (WHERE "active_to" IS NULL) + count(*) FILTER (WHERE "is_active_2024" IS NULL) + count(*) FILTER (WHERE "total_launches" IS NULL) + count(*) FILTER (WHERE "success_rate" IS NULL OR isnan("success_rate")) + count(*) FILTER (WHERE "altitude_m" IS NULL) + count(*) FILTER (WHERE "launch_pads" IS NULL) + count(*) FILTER (WHERE "latitude_advantage" IS NULL OR isnan("latitude_advantage")))::BIGINT AS m0,
    (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM launch_sites)))::BIGINT AS m1,
    (0)::BIGINT AS m2, (0)::BIGINT AS m3 FROM launch_sites
  UNION ALL
  SELECT 'satellites' AS dataset, (count(*) FILTER (WHERE "satellite_id" IS NULL) + count(*) FILTER (WHERE "name_and_alternate_names" IS NULL) + count(*) FILTER (WHERE "current_official_name" IS NULL) + count(*) FILTER (WHERE "country_of_un_registry" IS NULL) + count(*) FILTER (WHERE "country_of_operator" IS NULL) + count(*) FILTER (WHERE "operator_owner" IS NULL) + count(*) FILTER (WHERE "users" IS NULL) + count(*) FILTER (WHERE "purpose" IS NULL) + count(*) FILTER (WHERE "detailed_purpose" IS NULL) + count(*) FILTER (WHERE "class_of_orbit" IS NULL) + count(*) FILTER (WHERE "type_of_orbit" IS NULL) + count(*) FILTER (WHERE "longitude_of_geo_degrees" IS NULL OR isnan("longitude_of_geo_degrees")) + count(*) FILTER (WHERE "perigee_km" IS NULL OR isnan("perigee_km")) + count(*) FILTER (WHERE "apogee_km" IS NULL OR isnan("apogee_km")) + count(*) FILTER (WHERE "eccentricity" IS NULL OR isnan("eccentricity")) + count(*) FILTER (WHERE "inclination_degrees" IS NULL OR isnan("inclination_degrees")) + count(*) FILTER (WHERE "period_minutes" IS NULL OR isnan("period_minutes")) + count(*) FILTER (WHERE "launch_mass_kg" IS NULL OR isnan("launch_mass_kg")) + count(*) FILTER (WHERE "dry_mass_kg" IS NULL OR isnan("dry_mass_kg")) + count(*) FILTER (WHERE "power_watts" IS NULL OR isnan("power_watts")) + count(*) FILTER (WHERE "date_of_launch" IS NULL) + count(*) FILTER (WHERE "expected_lifetime_yrs" IS NULL OR isnan("expected_lifetime_yrs")) + count(*) FILTER (WHERE "contractor" IS NULL) + count(*) FILTER (WHERE "country_of_contractor" IS NULL) + count(*) FILTER (WHERE "launch_site" IS NULL) + count(*) FILTER (WHERE "launch_vehicle" IS NULL) + count(*) FILTER (WHERE "cospar_number" IS NULL) + count(*) FILTER (WHERE "norad_number" IS NULL OR isnan("norad_number")) + count(*) FILTER (WHERE "comments" IS NULL))::BIGINT AS m0,
    (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM satellites)))::BIGINT AS m1,
    (0)::BIGINT AS m2, (0)::BIGINT AS m3 FROM satellites
)
SELECT dataset, "Metric", "Count" FROM (
  SELECT dataset, 'Missing Values' AS "Metric", m0 AS "Count" FROM per
  UNION ALL SELECT dataset, 'Duplicate Rows', m1 FROM per
  UNION ALL SELECT dataset, 'Invalid Launch Costs', m2 FROM per
  UNION ALL SELECT dataset, 'Invalid Payload Mass', m3 FROM per)
