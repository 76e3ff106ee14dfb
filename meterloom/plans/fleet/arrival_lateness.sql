SELECT site_id, ingested_at::DATE AS arrival_day,
       count(*) AS reading_count,
       count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 3600) AS late_count,
       list_sort(list(delay))[(50 * count(*) + 99) // 100] AS delay_p50,
       list_sort(list(delay))[(95 * count(*) + 99) // 100] AS delay_p95,
       max(delay) AS delay_max
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS delay FROM flat_readings)
WHERE site_id IS NOT NULL AND delay IS NOT NULL
GROUP BY ALL
