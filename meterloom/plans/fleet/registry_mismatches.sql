SELECT device_id, problem, reported, registered, count(*) AS reading_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT device_id, 'site' AS problem, r.site_id AS reported, d.site_id AS registered, ts
    FROM flat_readings AS r JOIN devices AS d USING (device_id)
    WHERE r.site_id IS DISTINCT FROM d.site_id
    UNION ALL
    SELECT device_id, 'type', r.device_type, d.device_type, ts
    FROM flat_readings AS r JOIN devices AS d USING (device_id)
    WHERE r.device_type IS DISTINCT FROM d.device_type
    UNION ALL
    SELECT device_id, 'unregistered', NULL, NULL, ts
    FROM flat_readings ANTI JOIN devices USING (device_id)
    WHERE device_id IS NOT NULL
)
GROUP BY ALL
