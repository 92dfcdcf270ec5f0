-- uses: launches_typed, launches_corrected
SELECT * FROM launches_corrected
