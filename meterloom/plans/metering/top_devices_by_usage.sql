-- uses: feed_hours
SELECT day_utc,
       (row_number() OVER (PARTITION BY day_utc ORDER BY round(units, 6) DESC, device_id))::INT AS usage_rank,
       device_id, units, metered_hours
FROM (
    SELECT hour_utc::DATE AS day_utc, device_id, sum(delivered_units) AS units, count(*) AS metered_hours
    FROM feed_hours
    WHERE delivered_units IS NOT NULL
    GROUP BY ALL
)
QUALIFY usage_rank <= 10
