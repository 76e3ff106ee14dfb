-- uses: placed_feed
SELECT device_id,
       count(*) FILTER (earlier) AS count_before,
       count(*) FILTER (NOT earlier) AS count_after,
       avg(value) FILTER (earlier) AS mean_before,
       avg(value) FILTER (NOT earlier) AS mean_after,
       max(abs(share_before - share_after)) AS ks_distance
FROM (
    SELECT *,
           count(*) FILTER (earlier) OVER up_to / count(*) FILTER (earlier) OVER device AS share_before,
           count(*) FILTER (NOT earlier) OVER up_to / count(*) FILTER (NOT earlier) OVER device AS share_after
    FROM (SELECT *, ts < TIMESTAMPTZ '2025-10-01 00:00:00+00' AS earlier FROM placed_feed)
    WHERE value BETWEEN 0 AND 1000
    WINDOW device AS (PARTITION BY device_id), up_to AS (PARTITION BY device_id ORDER BY value)
)
GROUP BY device_id
HAVING count_before >= 30 AND count_after >= 30
