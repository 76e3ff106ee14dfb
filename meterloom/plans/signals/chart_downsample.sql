-- uses: placed_feed
SELECT reading_id, device_id, ts, value,
       row_number() OVER (PARTITION BY device_id, hour_utc ORDER BY place) = 1 AS is_first,
       row_number() OVER (PARTITION BY device_id, hour_utc ORDER BY place DESC) = 1 AS is_last,
       row_number() OVER (PARTITION BY device_id, hour_utc ORDER BY value, place) = 1 AS is_min,
       row_number() OVER (PARTITION BY device_id, hour_utc ORDER BY value DESC, place) = 1 AS is_max
FROM placed_feed
WHERE isfinite(value)
QUALIFY is_first OR is_last OR is_min OR is_max
