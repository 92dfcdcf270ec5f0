SELECT year(CASE WHEN regexp_matches(regexp_replace(date_of_launch, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
        THEN TRY_CAST(regexp_replace(date_of_launch, '^\s+|\s+$', '', 'g') AS DATE) END)::INT AS launch_year,
  class_of_orbit, purpose, count(*) AS satellites,
  coalesce(sum(CASE WHEN isnan(launch_mass_kg) THEN NULL ELSE launch_mass_kg END), 0.0) AS total_mass_kg
FROM satellites GROUP BY 1, 2, 3
