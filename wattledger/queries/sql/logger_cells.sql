-- Every field of every accepted logger line, as text, as a number and as a time.
-- uses: logger_line_classes
SELECT file_name, line_no, header_date, column_no, header[column_no] AS column_name,
    list_position(header, header[column_no]) = column_no AS is_first_of_name,
    nullif(fields[column_no], '') AS as_text,
    if(regexp_full_match(as_text, '[+-]?\d+(\.\d+)?'), try_cast(as_text AS DOUBLE), NULL) AS as_number,
    if(regexp_full_match(as_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d') AND as_text NOT LIKE '0000%',
       try_cast(as_text AS TIMESTAMP), NULL) AS as_time
FROM (SELECT *, generate_subscripts(fields, 1) AS column_no FROM logger_line_classes WHERE line_class = 'accepted')
