-- uses: kept_batches
SELECT batch_id, source_file, line_number, device_id, ingested_at, len(readings) AS reading_count, copies
FROM kept_batches
