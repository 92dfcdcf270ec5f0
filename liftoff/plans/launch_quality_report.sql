-- uses: launches_typed
SELECT * FROM (VALUES
 ('Missing Values', (SELECT sum((launch_id IS NULL)::INT + ("date" IS NULL)::INT + (rocket IS NULL)::INT + (operator IS NULL)::INT
   + (rocket_era IS NULL)::INT + (site_name IS NULL)::INT + (mission_name IS NULL)::INT + (payload_mass_kg IS NULL)::INT
   + (launch_cost_m_usd IS NULL)::INT + (launch_success IS NULL)::INT + (failure_mode IS NULL)::INT + (recorded_at IS NULL)::INT)::BIGINT FROM launches_typed)),
 ('Duplicate Rows', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM launches_typed)) FROM launches_typed)),
 ('Invalid Launch Costs', (SELECT count(*) FILTER (WHERE launch_cost_m_usd < 0) FROM launches_typed)),
 ('Invalid Payload Mass', (SELECT count(*) FILTER (WHERE payload_mass_kg <= 0) FROM launches_typed))
) t("Metric", "Count")
