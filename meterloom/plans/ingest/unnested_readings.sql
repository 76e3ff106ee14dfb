-- The typed readings of the kept batches, flagged if they predate commissioning.
-- uses: kept_batches
SELECT b.batch_id, b.device_id, b.site_id, b.device_type, b.ingested_at, b.source_file, b.line_number,
       b.reading.ts::TIMESTAMPTZ AS ts,
       nullif(b.reading.value, 'NaN'::DOUBLE) AS value,
       nullif(b.reading.rate, 'NaN'::DOUBLE) AS rate,
       b.reading.state AS state,
       nullif(b.reading.temperature, 'NaN'::DOUBLE) AS temperature,
       b.reading_pos,
       d.commissioned_at,
       coalesce(b.reading.ts::TIMESTAMPTZ < d.commissioned_at, false) AS premature
FROM (
    SELECT * EXCLUDE (readings), unnest(readings) AS reading, generate_subscripts(readings, 1) AS reading_pos
    FROM kept_batches
) AS b
LEFT JOIN devices AS d ON d.device_id = b.device_id
