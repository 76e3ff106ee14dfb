-- The curated readings, with their position in their batch's list.
-- uses: unnested_readings
SELECT * EXCLUDE (commissioned_at, premature) FROM unnested_readings WHERE NOT premature
