SELECT device_id, site_id, last_seen,
       CASE
           WHEN last_seen IS NULL THEN 'unseen'
           WHEN last_seen < TIMESTAMPTZ '2025-10-02 00:00:00+00' THEN 'stopped'
           WHEN last_seen > TIMESTAMPTZ '2025-10-03 00:00:00+00' THEN 'clock_ahead'
           ELSE 'reporting'
       END AS status
FROM devices
LEFT JOIN (SELECT device_id, max(ts) AS last_seen FROM flat_readings GROUP BY ALL) USING (device_id)
