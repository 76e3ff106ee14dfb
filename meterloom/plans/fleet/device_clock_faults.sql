SELECT device_id,
       count(*) AS reading_count,
       count(*) FILTER (ahead > 60) AS ahead_count,
       count(*) FILTER (ahead < -30 * 86400) AS reset_count,
       max(ahead) FILTER (ahead > 60) AS max_ahead_seconds,
       min(ingested_at) FILTER (ahead NOT BETWEEN -30 * 86400 AND 60) AS first_noticed_at,
       max(ingested_at) FILTER (ahead NOT BETWEEN -30 * 86400 AND 60) AS last_noticed_at
FROM (SELECT *, (epoch_us(ts) - epoch_us(ingested_at)) / 1e6 AS ahead FROM flat_readings)
WHERE device_id IS NOT NULL AND ahead IS NOT NULL
GROUP BY device_id
HAVING ahead_count + reset_count > 0
