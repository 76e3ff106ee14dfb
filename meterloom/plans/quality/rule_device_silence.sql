-- uses: placed_feed
SELECT 'R4' AS rule_id, device_id, site_id, hour_utc AS ts, 'error' AS severity,
       strftime(hour_utc, '%Y-%m-%dT%H:00:00.000Z') AS details
FROM (
    SELECT device_id, site_id,
           unnest(generate_series(
               date_trunc('hour', commissioned_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR, latest, INTERVAL 1 HOUR
           )) AS hour_utc
    FROM devices
    JOIN (SELECT device_id, max(ts) AS latest FROM placed_feed GROUP BY ALL) USING (device_id)
    WHERE expected_interval_s <= 300
)
ANTI JOIN placed_feed USING (device_id, hour_utc)
