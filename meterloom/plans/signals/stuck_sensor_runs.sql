-- uses: placed_feed
SELECT arg_min(reading_id, place) AS first_reading_id, device_id, value,
       min(ts) AS started_at, max(ts) AS ended_at, count(*) AS reading_count
FROM (SELECT *, place - row_number() OVER (PARTITION BY device_id, value ORDER BY place) AS island FROM placed_feed)
WHERE isfinite(value)
GROUP BY device_id, value, island
HAVING count(DISTINCT ts) >= 10
