-- uses: kept_batches, unnested_readings, dq_anomalies
SELECT (SELECT count(DISTINCT source_file) FROM raw_batches) AS files_read,
       (SELECT count(*) FROM raw_batches) AS batches_total,
       (SELECT count(*) FROM kept_batches) AS batches_unique,
       (SELECT count(*) FROM raw_batches) - (SELECT count(*) FROM kept_batches) AS batches_duplicate_discarded,
       (SELECT count(*) FROM kept_batches WHERE len(readings) = 0) AS empty_batches,
       (SELECT count(*) FROM unnested_readings) AS readings_total,
       (SELECT count(*) FROM unnested_readings WHERE premature) AS pre_commissioning_dropped,
       (SELECT count(*) FROM unnested_readings WHERE NOT premature) AS readings_kept,
       count(*) FILTER (rule_id = 'R1') AS anomalies_r1,
       count(*) FILTER (rule_id = 'R2') AS anomalies_r2,
       count(*) FILTER (rule_id = 'R3') AS anomalies_r3,
       count(*) FILTER (rule_id = 'R4') AS anomalies_r4,
       count(*) FILTER (severity = 'error') AS anomalies_error,
       count(*) FILTER (severity = 'warning') AS anomalies_warning
FROM dq_anomalies
