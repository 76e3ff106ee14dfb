-- uses: feed_hours
SELECT site_id, hour_utc::DATE AS day_utc,
       count(*) AS hour_count,
       avg(demand) AS mean_units,
       first(hour_utc ORDER BY round(demand, 6) DESC, hour_utc) AS peak_hour,
       first(demand ORDER BY round(demand, 6) DESC, hour_utc) AS peak_units
FROM (
    SELECT site_id, hour_utc, sum(delivered_units) AS demand
    FROM feed_hours
    WHERE site_id IS NOT NULL AND delivered_units IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
