-- uses: feed_hours
SELECT CASE grouping(site_id, device_type, day_utc)
           WHEN 0 THEN 'day' WHEN 1 THEN 'type' WHEN 3 THEN 'site' ELSE 'fleet'
       END AS grain,
       site_id, device_type, day_utc,
       count(DISTINCT device_id) AS device_count,
       count(*) AS device_hours,
       coalesce(sum(delivered_units), 0) AS units
FROM (SELECT *, hour_utc::DATE AS day_utc FROM feed_hours)
GROUP BY ROLLUP (site_id, device_type, day_utc)
HAVING count(*) > 0
