-- uses: kept_readings
SELECT device_id, ts::DATE AS day_utc, count(*) AS reading_count, count(*) FILTER (delivery > 1) AS resent_count
FROM (
    SELECT *, dense_rank() OVER (
        PARTITION BY device_id, ts, value, rate, state, temperature ORDER BY source_file, line_number
    ) AS delivery
    FROM kept_readings
    WHERE device_id IS NOT NULL AND ts IS NOT NULL
)
GROUP BY ALL
HAVING resent_count > 0
