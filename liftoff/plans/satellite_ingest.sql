SELECT * REPLACE (
  CASE WHEN regexp_matches(regexp_replace(date_of_launch, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN TRY_CAST(regexp_replace(date_of_launch, '^\s+|\s+$', '', 'g') AS DATE) END AS date_of_launch,
  CASE WHEN isnan(longitude_of_geo_degrees) THEN NULL ELSE longitude_of_geo_degrees END AS longitude_of_geo_degrees,
  CASE WHEN isnan(perigee_km) THEN NULL ELSE perigee_km END AS perigee_km,
  CASE WHEN isnan(apogee_km) THEN NULL ELSE apogee_km END AS apogee_km,
  CASE WHEN isnan(eccentricity) THEN NULL ELSE eccentricity END AS eccentricity,
  CASE WHEN isnan(inclination_degrees) THEN NULL ELSE inclination_degrees END AS inclination_degrees,
  CASE WHEN isnan(period_minutes) THEN NULL ELSE period_minutes END AS period_minutes,
  CASE WHEN isnan(launch_mass_kg) THEN NULL ELSE launch_mass_kg END AS launch_mass_kg,
  CASE WHEN isnan(dry_mass_kg) THEN NULL ELSE dry_mass_kg END AS dry_mass_kg,
  CASE WHEN isnan(power_watts) THEN NULL ELSE power_watts END AS power_watts,
  CASE WHEN isnan(expected_lifetime_yrs) THEN NULL ELSE expected_lifetime_yrs END AS expected_lifetime_yrs,
  CASE WHEN isnan(norad_number) THEN NULL ELSE norad_number END AS norad_number
) FROM satellites
