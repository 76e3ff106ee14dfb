-- The readings of each batch's first valid line, as JSON, without those from before commissioning.
-- uses: judged_lines, json_readings
SELECT source_file, line_number, doc, reading
FROM (
    SELECT * FROM judged_lines
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY doc ->> 'batch_id' ORDER BY source_file, line_number) = 1
)
JOIN json_readings USING (source_file, line_number)
LEFT JOIN devices AS d ON d.device_id = (doc ->> 'device_id')
WHERE NOT coalesce(try_cast(reading ->> 'ts' AS TIMESTAMPTZ) < d.commissioned_at, false)
