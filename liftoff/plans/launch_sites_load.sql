SELECT * FROM launch_sites
