SELECT DISTINCT *
FROM device_changes
WHERE device_id IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('upsert', 'delete')
