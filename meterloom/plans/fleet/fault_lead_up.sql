-- uses: placed_feed
SELECT o.reading_id, o.device_id, o.ts,
       count(r.reading_id) AS reading_count,
       avg(r.value) FILTER (isfinite(r.value)) AS value_avg,
       min(r.temperature) FILTER (isfinite(r.temperature)) AS temperature_min,
       max(r.temperature) FILTER (isfinite(r.temperature)) AS temperature_max
FROM (
    SELECT * FROM placed_feed
    QUALIFY state = 'FAULT' AND lag(state) OVER (PARTITION BY device_id ORDER BY place) IS DISTINCT FROM 'FAULT'
) AS o
LEFT JOIN placed_feed AS r
    ON r.device_id = o.device_id AND epoch_us(r.ts) >= epoch_us(o.ts) - 7200000000 AND r.ts < o.ts
GROUP BY ALL
