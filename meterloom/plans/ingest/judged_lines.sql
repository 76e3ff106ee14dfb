-- uses: json_lines, json_readings
WITH flaws AS (
    SELECT source_file, line_number,
           bool_or(json_type(reading) IS DISTINCT FROM 'OBJECT') AS bad_element,
           bool_or(
               NOT coalesce(regexp_full_match(reading ->> 'ts', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z'), false)
               OR try_cast((reading ->> 'ts')[:10] AS DATE) IS NULL
           ) AS bad_ts,
           bool_or(list_has_any(
               [json_type(reading, '$.value'), json_type(reading, '$.rate'), json_type(reading, '$.temperature')],
               ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']
           )) AS bad_measure
    FROM json_readings
    GROUP BY ALL
)
SELECT source_file, line_number, doc,
       CASE
           WHEN doc IS NULL THEN 'not_json'
           WHEN json_type(doc, '$.batch_id') IS DISTINCT FROM 'VARCHAR' OR (doc ->> 'batch_id') = ''
             OR json_type(doc, '$.device_id') IS DISTINCT FROM 'VARCHAR' OR (doc ->> 'device_id') = ''
               THEN 'bad_envelope'
           WHEN json_type(doc, '$.readings') IS DISTINCT FROM 'ARRAY' OR bad_element THEN 'bad_readings'
           WHEN bad_ts THEN 'bad_ts'
           WHEN bad_measure THEN 'bad_measure'
           ELSE 'ok'
       END AS verdict
FROM json_lines
LEFT JOIN flaws USING (source_file, line_number)
