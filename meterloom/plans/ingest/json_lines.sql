-- The raw lines, with those that are one JSON object as "doc".
SELECT *, CASE WHEN json_type(try_cast(line_text AS JSON)) = 'OBJECT' THEN line_text::JSON END AS doc
FROM raw_lines
