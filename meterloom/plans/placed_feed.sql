-- The rows of the flat feed that have a device and a time, numbered along each device.
SELECT *,
       row_number() OVER (PARTITION BY device_id ORDER BY ts, batch_id NULLS LAST, reading_id) AS place,
       date_trunc('hour', ts) AS hour_utc,
       ts::DATE AS day_utc
FROM flat_readings
WHERE device_id IS NOT NULL AND ts IS NOT NULL
