-- uses: placed_feed
WITH segments AS (
    SELECT device_id, day_utc, rate AS r0, lead(rate) OVER in_hour AS r1,
           floor(epoch(lead(ts) OVER in_hour)) - floor(epoch(ts)) AS dt
    FROM placed_feed
    WINDOW in_hour AS (PARTITION BY device_id, hour_utc ORDER BY place)
),
areas AS (
    SELECT device_id, day_utc,
           unnest(CASE
               WHEN NOT coalesce(isfinite(r0) AND isfinite(r1), false) THEN [0]
               WHEN r0 * r1 >= 0 THEN [(r0 + r1) / 2 * dt]
               ELSE [r0 / 2 * dt * r0 / (r0 - r1), r1 / 2 * dt * r1 / (r1 - r0)]
           END) AS area
    FROM segments
)
SELECT device_id, day_utc, sum(greatest(area, 0)) AS forward_units, sum(greatest(-area, 0)) AS reverse_units
FROM areas
GROUP BY ALL
