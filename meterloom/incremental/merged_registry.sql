-- uses: valid_device_changes
SELECT device_id, site_id, device_type, expected_interval_s, commissioned_at, change_id AS last_change_id
FROM valid_device_changes
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY changed_at DESC, change_id DESC) = 1 AND change_kind = 'upsert'
UNION ALL
SELECT device_id, site_id, device_type, expected_interval_s, commissioned_at, NULL
FROM main.devices ANTI JOIN valid_device_changes USING (device_id)
