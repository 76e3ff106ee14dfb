-- Each batch's first copy by file and line.
SELECT *, count(*) OVER (PARTITION BY batch_id) AS copies
FROM raw_batches
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY source_file, line_number) = 1
