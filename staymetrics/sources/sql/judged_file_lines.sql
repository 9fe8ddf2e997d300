-- Every line with its file's header names, its fields and what kind of line it is.
WITH headers AS (
    SELECT file_id, string_split(line_text, ',') AS names FROM booking_file_lines WHERE line_no = 1
)
SELECT file_id, line_no, coalesce(names, []) AS names,
       regexp_extract_all(line_text || ',', '(?s)("(?:[^"\\]|\\.)*"|[^",]*),', 1) AS fields,
       CASE
           WHEN line_no = 1 THEN 'header'
           WHEN regexp_full_match(line_text, '[\x00-\x20]*') THEN 'blank'
           WHEN array_to_string(fields, ',') = line_text AND len(fields) = len(names) THEN 'good'
           ELSE 'malformed'
       END AS kind
FROM booking_file_lines LEFT JOIN headers USING (file_id)
