-- uses: placed_feed
SELECT reading_id, device_id,
       count(*) OVER past AS reading_count,
       avg(value) OVER past AS value_avg,
       min(value) OVER past AS value_min,
       max(value) OVER past AS value_max
FROM placed_feed
WHERE value BETWEEN 0 AND 1000
WINDOW past AS (PARTITION BY device_id ORDER BY epoch_us(ts) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
