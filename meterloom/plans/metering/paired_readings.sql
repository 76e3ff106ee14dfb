-- Each placed curated reading with the time and rate of the next one in its hour.
-- uses: kept_readings
SELECT *, row_number() OVER in_hour AS place, lead(ts) OVER in_hour AS next_ts, lead(rate) OVER in_hour AS next_rate
FROM (SELECT *, date_trunc('hour', ts) AS hour_utc FROM kept_readings)
WHERE device_id IS NOT NULL AND ts IS NOT NULL
WINDOW in_hour AS (PARTITION BY device_id, hour_utc ORDER BY ts, batch_id NULLS LAST, reading_pos)
