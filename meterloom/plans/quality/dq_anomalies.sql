-- The tiny margin keeps float noise from turning an exact tie with the threshold into a hit.
-- uses: kept_readings
WITH baselined AS (
    SELECT *, count(*) FILTER (isfinite(value)) OVER history = 30
              AND min(value) OVER history < max(value) OVER history AS judged,
           avg(value) FILTER (isfinite(value)) OVER history AS mu,
           stddev_pop(value) FILTER (isfinite(value)) OVER history AS sigma
    FROM kept_readings
    WHERE device_id IS NOT NULL
    WINDOW history AS (
        PARTITION BY device_id ORDER BY ts NULLS LAST, batch_id NULLS LAST, reading_pos
        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    )
),
expected_hours AS (
    SELECT device_id, site_id,
           unnest(generate_series(
               date_trunc('hour', commissioned_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR, latest, INTERVAL 1 HOUR
           )) AS hour_utc
    FROM devices
    JOIN (SELECT device_id, max(ts) AS latest FROM kept_readings GROUP BY ALL) USING (device_id)
    WHERE expected_interval_s <= 300
),
hits AS (
    SELECT 'R1' AS rule_id, device_id, site_id, ts, 'error' AS severity, batch_id,
           value::VARCHAR AS details, reading_pos
    FROM kept_readings WHERE value < 0 OR value > 1000
    UNION ALL
    SELECT 'R2', device_id, site_id, ts, 'warning', batch_id, 'FAULT', reading_pos
    FROM kept_readings WHERE state = 'FAULT'
    UNION ALL
    SELECT 'R3', device_id, site_id, ts, 'warning', batch_id, printf('%.2f', (value - mu) / sigma), reading_pos
    FROM baselined WHERE judged AND abs(value - mu) > (5 + 1e-8) * sigma
    UNION ALL
    SELECT 'R4', device_id, site_id, hour_utc, 'error', NULL, strftime(hour_utc, '%Y-%m-%dT%H:00:00.000Z'), 0
    FROM expected_hours
    ANTI JOIN (SELECT device_id, date_trunc('hour', ts) AS hour_utc FROM kept_readings) USING (device_id, hour_utc)
)
SELECT * EXCLUDE (reading_pos)
FROM hits
QUALIFY row_number() OVER (PARTITION BY rule_id, device_id, ts ORDER BY batch_id NULLS LAST, reading_pos) = 1
