-- What each row of the four tables adds to the figures of its site and day.
-- uses: kept_readings, dq_anomalies, hourly_aggregates, hourly_billing
SELECT site_id, ts::DATE AS day_utc, 1 AS readings FROM kept_readings
UNION ALL BY NAME SELECT site_id, ts::DATE AS day_utc, 1 AS anomalies FROM dq_anomalies
UNION ALL BY NAME SELECT site_id, hour_utc::DATE AS day_utc, delivered_units AS units FROM hourly_aggregates
UNION ALL BY NAME SELECT site_id, hour_utc::DATE AS day_utc, amount FROM hourly_billing
