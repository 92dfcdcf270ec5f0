SELECT site_name, problem FROM (
  SELECT site_name, 'latitude_missing' AS problem FROM launch_sites WHERE latitude IS NULL OR isnan(latitude)
  UNION ALL SELECT site_name, 'latitude_out_of_range' FROM launch_sites WHERE latitude < -90 OR latitude > 90
  UNION ALL SELECT site_name, 'longitude_missing' FROM launch_sites WHERE longitude IS NULL OR isnan(longitude)
  UNION ALL SELECT site_name, 'longitude_out_of_range' FROM launch_sites WHERE longitude < -180 OR longitude > 180)
