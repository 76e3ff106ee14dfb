-- uses: placed_feed
WITH heard AS (
    SELECT r.site_id, device_id, ts
    FROM placed_feed AS r
    LEFT JOIN devices USING (device_id)
    WHERE r.site_id IS NOT NULL AND NOT coalesce(ts < commissioned_at, false)
),
gaps AS (
    SELECT site_id, ts AS started_at, lead(ts) OVER (PARTITION BY site_id ORDER BY ts) AS ended_at,
           (epoch_us(ended_at) - epoch_us(ts)) / 1e6 AS outage_seconds
    FROM heard
    QUALIFY outage_seconds > 3600
)
SELECT g.*, count(DISTINCT device_id) AS devices_before
FROM gaps AS g
JOIN heard AS h ON h.site_id = g.site_id AND h.ts BETWEEN g.started_at - INTERVAL 1 HOUR AND g.started_at
GROUP BY ALL
