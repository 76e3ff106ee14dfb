-- uses: placed_feed
WITH points AS (
    SELECT device_id, epoch_us(ts) AS t, avg(value) AS value
    FROM placed_feed
    WHERE value BETWEEN 0 AND 1000
    GROUP BY ALL
),
segments AS (
    SELECT *, lead(t) OVER device AS next_t, lead(value) OVER device AS next_value
    FROM points
    WINDOW device AS (PARTITION BY device_id ORDER BY t)
    QUALIFY next_t - t <= 1800000000
)
SELECT device_id, to_timestamp(t // 1000000) AS grid_ts, value, false AS interpolated
FROM points
WHERE t % 300000000 = 0
UNION ALL
SELECT device_id, to_timestamp(tick // 1000000), value + (next_value - value) * (tick - t) / (next_t - t), true
FROM (SELECT *, unnest(range(t - t % 300000000, next_t, 300000000)) AS tick FROM segments)
WHERE tick > t
