-- A linear rate integrates to its value at the middle of a stretch times the stretch's length.
-- uses: placed_feed
WITH segments AS (
    SELECT device_id, state, rate AS r0, lead(rate) OVER device AS r1,
           epoch_us(ts) AS t0, epoch_us(lead(ts) OVER device) AS t1,
           [hour_utc, hour_utc + INTERVAL 1 HOUR] AS reachable
    FROM placed_feed
    WINDOW device AS (PARTITION BY device_id ORDER BY place)
    QUALIFY isfinite(r0) AND isfinite(r1) AND t1 - t0 BETWEEN 1 AND 3600000000
),
pieces AS (
    SELECT *, greatest(t0, epoch_us(hour_utc)) - t0 AS a, least(t1, epoch_us(hour_utc) + 3600000000) - t0 AS b
    FROM (SELECT *, unnest(reachable) AS hour_utc FROM segments)
)
SELECT device_id, hour_utc,
       sum(b - a) / 1e6 AS covered_seconds,
       sum((r0 + (r1 - r0) * (a + b) / 2 / (t1 - t0)) * (b - a) / 1e6) AS delivered_units,
       coalesce(sum(b - a) FILTER (state = 'ACTIVE'), 0) / 1e6 AS active_seconds
FROM pieces
WHERE a < b
GROUP BY ALL
