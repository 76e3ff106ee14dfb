-- The elements of each line's readings array.
-- uses: json_lines
SELECT source_file, line_number, unnest(json_extract(doc, '$.readings[*]')) AS reading FROM json_lines
