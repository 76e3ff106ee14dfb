-- uses: placed_feed, valid_device_changes
SELECT reading_id, change_id,
       coalesce(change_kind = 'upsert', d.device_id IS NOT NULL) AS registered,
       CASE WHEN change_id IS NULL THEN d.site_id WHEN registered THEN c.site_id END AS registry_site_id,
       CASE WHEN change_id IS NULL THEN d.device_type WHEN registered THEN c.device_type END AS registry_device_type,
       CASE WHEN change_id IS NULL THEN d.expected_interval_s WHEN registered THEN c.expected_interval_s END
           AS expected_interval_s
FROM placed_feed AS r
LEFT JOIN valid_device_changes AS c ON c.device_id = r.device_id AND c.changed_at <= r.ts
LEFT JOIN devices AS d ON d.device_id = r.device_id
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY changed_at DESC, change_id DESC) = 1
