-- uses: paired_readings
SELECT device_id,
       first(site_id ORDER BY place) AS site_id,
       first(device_type ORDER BY place) AS device_type,
       hour_utc,
       count(*) AS samples_count,
       avg(value) AS value_avg,
       min(value) AS value_min,
       max(value) AS value_max,
       CASE
           WHEN count(*) = 1 THEN 0
           WHEN NOT bool_or(rate IS NULL) THEN nullif(sum(dt * (rate + next_rate) / 2), 'NaN'::DOUBLE)
       END AS delivered_units,
       coalesce(sum(dt) FILTER (state = 'ACTIVE'), 0)::BIGINT AS active_seconds
FROM (SELECT *, floor(epoch(next_ts)) - floor(epoch(ts)) AS dt FROM paired_readings)
GROUP BY device_id, hour_utc
