-- A peak begins when some period does, so it is enough to count at those instants.
-- uses: placed_feed
WITH periods AS (
    SELECT site_id, hour_utc, device_id, ts, lead(ts) OVER (PARTITION BY device_id, hour_utc ORDER BY place) AS next_ts
    FROM placed_feed
    QUALIFY state = 'ACTIVE' AND site_id IS NOT NULL AND ts < next_ts
)
SELECT site_id, ts::DATE AS day_utc, max(active) AS peak_devices, first(ts ORDER BY active DESC, ts) AS peak_at
FROM (
    SELECT s.site_id, s.ts, count(*) AS active
    FROM (SELECT DISTINCT site_id, hour_utc, ts FROM periods) AS s
    JOIN periods AS p ON p.site_id = s.site_id AND p.hour_utc = s.hour_utc AND p.ts <= s.ts AND s.ts < p.next_ts
    GROUP BY ALL
)
GROUP BY ALL
