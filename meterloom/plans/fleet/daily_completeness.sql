WITH filled AS (
    SELECT DISTINCT device_id, commissioned_at, expected_interval_s,
           (epoch_us(ts) - epoch_us(commissioned_at)) // (expected_interval_s * 1000000) AS slot
    FROM flat_readings
    JOIN devices USING (device_id)
    WHERE expected_interval_s > 0 AND ts >= commissioned_at
),
expected AS (
    SELECT device_id, commissioned_at, expected_interval_s, unnest(generate_series(0, last_slot)) AS slot
    FROM (SELECT * EXCLUDE (slot), max(slot) AS last_slot FROM filled GROUP BY ALL)
)
SELECT e.device_id,
       (e.commissioned_at + to_seconds(e.slot * e.expected_interval_s))::DATE AS day_utc,
       count(*) AS expected_slots,
       count(f.slot) AS filled_slots,
       count(f.slot) / count(*) AS completeness
FROM expected AS e
LEFT JOIN filled AS f ON f.device_id = e.device_id AND f.slot = e.slot
GROUP BY ALL
