-- uses: unnested_readings
SELECT device_id, commissioned_at,
       count(*) AS dropped_readings,
       count(DISTINCT (source_file, line_number)) AS batch_count,
       min(ts) AS first_ts,
       max(ts) AS last_ts
FROM unnested_readings
WHERE premature
GROUP BY ALL
