-- uses: kept_batches
SELECT k.batch_id,
       count(*) AS copies,
       count(DISTINCT c.source_file) AS file_count,
       count(*) FILTER (
           c.device_id IS DISTINCT FROM k.device_id
           OR c.site_id IS DISTINCT FROM k.site_id
           OR c.device_type IS DISTINCT FROM k.device_type
           OR c.readings IS DISTINCT FROM k.readings
       ) AS differing_copies,
       max(coalesce(len(k.readings), 0)) AS kept_readings,
       max(coalesce(len(c.readings), 0)) AS most_readings
FROM kept_batches AS k
JOIN raw_batches AS c ON c.batch_id = k.batch_id
GROUP BY k.batch_id
HAVING count(*) > 1
