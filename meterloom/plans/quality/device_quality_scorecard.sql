-- uses: kept_batches, kept_readings, dq_anomalies
SELECT *,
       1000 * (anomalies_r1 + anomalies_r2 + anomalies_r3 + anomalies_r4) / nullif(readings_kept, 0)
           AS anomalies_per_thousand
FROM (
    SELECT device_id,
           device_id IN (SELECT device_id FROM devices) AS registered,
           batches_received,
           (SELECT count(*) FROM kept_batches WHERE device_id = u.device_id) AS batches_kept,
           (SELECT count(*) FROM kept_readings WHERE device_id = u.device_id) AS readings_kept,
           (SELECT count(*) FROM dq_anomalies WHERE device_id = u.device_id AND rule_id = 'R1') AS anomalies_r1,
           (SELECT count(*) FROM dq_anomalies WHERE device_id = u.device_id AND rule_id = 'R2') AS anomalies_r2,
           (SELECT count(*) FROM dq_anomalies WHERE device_id = u.device_id AND rule_id = 'R3') AS anomalies_r3,
           (SELECT count(*) FROM dq_anomalies WHERE device_id = u.device_id AND rule_id = 'R4') AS anomalies_r4
    FROM (SELECT device_id, count(*) AS batches_received FROM raw_batches GROUP BY ALL) AS u
    WHERE device_id IS NOT NULL
)
