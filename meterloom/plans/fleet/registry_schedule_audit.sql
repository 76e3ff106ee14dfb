-- uses: placed_feed
SELECT device_id, expected_interval_s,
       median(gap) AS observed_interval_s,
       coalesce(abs(expected_interval_s / observed_interval_s - 1) > 0.25, expected_interval_s IS NULL) AS interval_suspect,
       commissioned_at,
       min(ts) AS first_ts,
       count(*) FILTER (ts < commissioned_at) AS premature_readings,
       coalesce(
           abs(epoch_us(first_ts) - epoch_us(commissioned_at)) > 86400e6 OR max(ts) < commissioned_at,
           commissioned_at IS NULL
       ) AS commissioning_suspect
FROM (
    SELECT *, nullif(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY device_id ORDER BY ts)), 0) / 1e6 AS gap
    FROM (
        SELECT device_id, CASE WHEN coalesce(ts >= ingested_at - INTERVAL 720 HOUR, true) THEN ts END AS ts
        FROM placed_feed
    )
)
JOIN devices USING (device_id)
GROUP BY device_id, expected_interval_s, commissioned_at
