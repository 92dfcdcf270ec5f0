-- uses: launches_typed, enhanced
SELECT * FROM enhanced
