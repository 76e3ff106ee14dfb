-- uses: valid_json_readings
WITH objects AS (
    SELECT 'batch' AS scope, doc ->> 'device_id' AS device_id, doc AS holder,
           ['batch_id', 'device_id', 'site_id', 'device_type', 'ingested_at', 'readings'] AS declared
    FROM valid_json_readings
    UNION ALL
    SELECT 'reading', doc ->> 'device_id', reading, ['ts', 'value', 'rate', 'state', 'temperature']
    FROM valid_json_readings
)
SELECT scope, member_name, count(*) AS filled_rows, count(DISTINCT device_id) AS device_count
FROM (SELECT *, unnest(json_keys(holder)) AS member_name FROM objects)
WHERE NOT list_contains(declared, member_name) AND json_type(holder, '/' || member_name) <> 'NULL'
GROUP BY ALL
