-- uses: valid_json_readings
SELECT doc ->> 'batch_id' AS batch_id,
       doc ->> 'device_id' AS device_id,
       CASE WHEN json_type(doc, '$.site_id') = 'VARCHAR' THEN doc ->> 'site_id' END AS site_id,
       CASE WHEN json_type(doc, '$.device_type') = 'VARCHAR' THEN doc ->> 'device_type' END AS device_type,
       CASE WHEN json_type(doc, '$.ingested_at') = 'VARCHAR' THEN doc ->> 'ingested_at' END AS ingested_at,
       source_file,
       line_number,
       (reading ->> 'ts')::TIMESTAMPTZ AS ts,
       (reading ->> 'value')::DOUBLE AS value,
       (reading ->> 'rate')::DOUBLE AS rate,
       CASE WHEN json_type(reading, '$.state') = 'VARCHAR' THEN reading ->> 'state' END AS state,
       (reading ->> 'temperature')::DOUBLE AS temperature
FROM valid_json_readings
