-- The hourly table of the flat feed.
-- uses: placed_feed
SELECT device_id,
       first(site_id ORDER BY place) AS site_id,
       first(device_type ORDER BY place) AS device_type,
       hour_utc,
       count(*) AS samples_count,
       avg(value) FILTER (NOT isnan(value)) AS value_avg,
       min(value) FILTER (NOT isnan(value)) AS value_min,
       max(value) FILTER (NOT isnan(value)) AS value_max,
       CASE
           WHEN count(*) = 1 THEN 0
           WHEN NOT bool_or(rate IS NULL OR isnan(rate)) THEN nullif(sum(dt * (rate + next_rate) / 2), 'NaN'::DOUBLE)
       END AS delivered_units,
       coalesce(sum(dt) FILTER (state = 'ACTIVE'), 0)::BIGINT AS active_seconds
FROM (
    SELECT *, lead(rate) OVER in_hour AS next_rate, floor(epoch(lead(ts) OVER in_hour)) - floor(epoch(ts)) AS dt
    FROM placed_feed
    WINDOW in_hour AS (PARTITION BY device_id, hour_utc ORDER BY place)
)
GROUP BY device_id, hour_utc
