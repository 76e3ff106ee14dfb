-- uses: valid_device_changes
WITH states AS (
    SELECT device_id, NULL::TIMESTAMPTZ AS valid_from,
           struct_pack(site_id, device_type, expected_interval_s, commissioned_at) AS entry
    FROM devices
    UNION ALL
    SELECT device_id, changed_at,
           CASE WHEN change_kind = 'upsert' THEN struct_pack(site_id, device_type, expected_interval_s, commissioned_at) END
    FROM valid_device_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY device_id, changed_at)
),
turns AS (
    SELECT * FROM states
    QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY device_id ORDER BY valid_from NULLS FIRST)
)
SELECT device_id,
       row_number() OVER (PARTITION BY device_id ORDER BY valid_from NULLS FIRST) AS version_no,
       entry.*, valid_from, valid_to
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM turns)
WHERE entry IS NOT NULL
