-- uses: kept_batches
SELECT batch_id, device_id, site_id, device_type, ingested_at, source_file, line_number
FROM kept_batches
WHERE len(readings) = 0
