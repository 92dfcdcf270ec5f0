SELECT class_of_orbit, count(*) AS satellites, round(round(CAST(count(*) * 100.0 / (SELECT count(*) FROM satellites) AS DECIMAL(38,12)), 9), 2)::DOUBLE AS percentage
FROM satellites GROUP BY class_of_orbit
