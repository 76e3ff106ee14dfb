-- uses: placed_feed
WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY device_id, day_utc) AS median_value
    FROM placed_feed
    WHERE isfinite(value)
    QUALIFY count(*) OVER (PARTITION BY device_id, day_utc) >= 30
)
SELECT reading_id, device_id, ts, value, median_value, mad, (value - median_value) / (1.4826 * mad) AS robust_z
FROM (SELECT *, median(abs(value - median_value)) OVER (PARTITION BY device_id, day_utc) AS mad FROM centred)
WHERE mad > 0 AND abs(robust_z) > 5
