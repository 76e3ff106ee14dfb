-- uses: kept_readings
SELECT * EXCLUDE (reading_pos) FROM kept_readings
