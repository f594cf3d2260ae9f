-- Every logger line with its fields, its file's header and its class.
WITH split AS (
    SELECT *,
        [if(raw[1] = '"', replace(regexp_replace(raw, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), raw)
         FOR raw IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*[^,]*|[^,]*)', 1)] AS fields,
        regexp_full_match(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*[^,]*|[^,]*)', 1)[-1], '"(?:[^"]|"")*'
        ) AS is_unclosed
    FROM scada_logger_lines
),
headers AS (SELECT * FROM split QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name))
SELECT file_name, s.line_no, s.fields, h.fields AS header, h.export_date AS header_date,
    CASE WHEN s.line_no = h.line_no THEN 'header' WHEN s.line_text = '' THEN 'empty'
         WHEN s.line_text = h.line_text THEN 'repeat'
         WHEN s.is_unclosed OR len(s.fields) <> len(h.fields) THEN 'malformed' ELSE 'accepted' END AS line_class
FROM split s JOIN headers h USING (file_name)
