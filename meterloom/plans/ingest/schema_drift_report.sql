-- uses: json_lines, json_readings
WITH objects AS (
    SELECT 'batch' AS scope, source_file, line_number, doc FROM json_lines
    UNION ALL
    SELECT 'reading', source_file, line_number, reading FROM json_readings
),
members AS (SELECT *, unnest(json_keys(doc)) AS member_name FROM objects)
SELECT scope, member_name,
       CASE json_type(doc, '/' || member_name)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
       END AS json_type,
       count(*) AS occurrences,
       count(DISTINCT (source_file, line_number)) AS line_count,
       min(source_file) AS first_file,
       max(source_file) AS last_file,
       CASE scope
           WHEN 'batch' THEN member_name IN ('batch_id', 'device_id', 'site_id', 'device_type', 'ingested_at', 'readings')
           ELSE member_name IN ('ts', 'value', 'rate', 'state', 'temperature')
       END AS declared
FROM members
GROUP BY ALL
