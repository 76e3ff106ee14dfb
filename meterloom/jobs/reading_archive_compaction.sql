SELECT ts::DATE AS day_utc,
       sum(copies)::BIGINT AS rows_in,
       count(*) AS rows_kept,
       count(DISTINCT device_id) AS device_count,
       min(kept_id) AS first_reading_id,
       max(kept_id) AS last_reading_id
FROM (
    SELECT * EXCLUDE (reading_id, ingested_at), min(reading_id) AS kept_id, count(*) AS copies
    FROM flat_readings
    GROUP BY ALL
)
GROUP BY ALL
