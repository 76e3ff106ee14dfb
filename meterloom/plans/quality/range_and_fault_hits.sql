SELECT reading_id, 'R1' AS rule_id, 'error' AS severity, device_id, site_id, ts, batch_id, value
FROM flat_readings
WHERE NOT isnan(value) AND (value < 0 OR value > 1000)
UNION ALL
SELECT reading_id, 'R2', 'warning', device_id, site_id, ts, batch_id, nullif(value, 'NaN'::DOUBLE)
FROM flat_readings
WHERE state = 'FAULT'
