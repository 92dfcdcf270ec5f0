SELECT dataset, "column", present, non_null FROM (VALUES
  (1, 'launches', 'date', true, (SELECT count("date") FROM launches)),
  (2, 'launches', 'rocket', true, (SELECT count(rocket) FROM launches)),
  (3, 'launches', 'payload_mass_kg', true, (SELECT count(payload_mass_kg) FROM launches)),
  (4, 'launches', 'launch_cost_m_usd', true, (SELECT count(launch_cost_m_usd) FROM launches)),
  (5, 'launches', 'launch_success', true, (SELECT count(launch_success) FROM launches)),
  (6, 'launches', 'failure_mode', true, (SELECT count(failure_mode) FROM launches)),
  (7, 'rockets', 'rocket', true, (SELECT count(rocket) FROM rockets)),
  (8, 'rockets', 'payload_to_leo_kg', true, (SELECT count(payload_to_leo_kg) FROM rockets)),
  (9, 'launch_sites', 'site_name', true, (SELECT count(site_name) FROM launch_sites)),
  (10, 'launch_sites', 'country', true, (SELECT count(country) FROM launch_sites)),
  (11, 'launch_sites', 'latitude', true, (SELECT count(latitude) FROM launch_sites)),
  (12, 'launch_sites', 'longitude', true, (SELECT count(longitude) FROM launch_sites)),
  (13, 'satellites', 'class_of_orbit', true, (SELECT count(class_of_orbit) FROM satellites)),
  (14, 'satellites', 'launch_mass_kg', true, (SELECT count(launch_mass_kg) FROM satellites))
) t(i, dataset, "column", present, non_null)
