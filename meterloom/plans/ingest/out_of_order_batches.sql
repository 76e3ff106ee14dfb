-- uses: unnested_readings
WITH spans AS (
    SELECT source_file, line_number, batch_id, device_id, min(ts) AS first_ts, max(ts) AS last_ts
    FROM unnested_readings
    WHERE device_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT s.source_file, s.line_number, s.batch_id, s.device_id, s.first_ts, s.last_ts,
       max(e.last_ts) AS prior_max_ts,
       bool_or(e.first_ts <= s.last_ts AND s.first_ts <= e.last_ts) AS overlaps_earlier
FROM spans AS s
JOIN spans AS e
    ON e.device_id = s.device_id AND (e.source_file, e.line_number) < (s.source_file, s.line_number)
GROUP BY s.source_file, s.line_number, s.batch_id, s.device_id, s.first_ts, s.last_ts
HAVING s.first_ts <= max(e.last_ts)
