-- uses: placed_feed
SELECT reading_id, device_id, ts, segment_seconds, segment_units,
       sum(segment_units) OVER (PARTITION BY device_id ORDER BY place) AS meter_units
FROM (
    SELECT *, CASE WHEN isfinite(mean_rate) THEN segment_seconds * mean_rate ELSE 0 END AS segment_units
    FROM (
        SELECT *, (rate + lag(rate) OVER in_hour) / 2 AS mean_rate,
               coalesce(floor(epoch(ts)) - floor(epoch(lag(ts) OVER in_hour)), 0)::BIGINT AS segment_seconds
        FROM placed_feed
        WINDOW in_hour AS (PARTITION BY device_id, hour_utc ORDER BY place)
    )
)
