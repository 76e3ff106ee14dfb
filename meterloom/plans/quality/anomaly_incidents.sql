-- uses: dq_anomalies
WITH gapped AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY device_id ORDER BY ts)) AS gap
    FROM dq_anomalies
    WHERE device_id IS NOT NULL AND ts IS NOT NULL
)
SELECT device_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS anomaly_count,
       string_agg(DISTINCT rule_id, ',' ORDER BY rule_id) AS rule_ids,
       CASE WHEN bool_or(severity = 'error') THEN 'error' ELSE 'warning' END AS severity
FROM (SELECT *, count(*) FILTER (gap > 3600e6) OVER (PARTITION BY device_id ORDER BY ts) AS incident FROM gapped)
GROUP BY device_id, incident
