-- uses: placed_feed
SELECT site_id, device_id,
       count(*) AS common_hours,
       avg(peers) AS mean_peers,
       CASE WHEN least(max(own) - min(own), max(rest) - min(rest)) >= 1e-9 THEN corr(own, rest) END AS correlation
FROM (
    SELECT *, avg(own) OVER neighbours AS rest, count(*) OVER neighbours AS peers
    FROM (
        SELECT site_id, device_id, hour_utc, avg(rate) AS own
        FROM placed_feed
        WHERE site_id IS NOT NULL AND isfinite(rate)
        GROUP BY ALL
    )
    WINDOW neighbours AS (
        PARTITION BY site_id, hour_utc ORDER BY device_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
WHERE peers > 0
GROUP BY site_id, device_id
HAVING count(*) >= 12
