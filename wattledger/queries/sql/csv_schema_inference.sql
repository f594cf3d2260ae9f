-- uses: logger_line_classes, logger_cells
WITH positions AS (
    SELECT file_name, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header) AS column_name
    FROM logger_line_classes
    WHERE line_class = 'header'
),
inferred AS (
    SELECT positions.*, count(as_text) AS filled_values,
        CASE WHEN filled_values = 0 THEN 'string'
             WHEN bool_and(regexp_full_match(as_text, '[+-]?\d{1,18}')) THEN 'bigint'
             WHEN count(as_number) = filled_values THEN 'double'
             WHEN count(as_time) = filled_values THEN 'timestamp' ELSE 'string' END AS inferred_type
    FROM positions LEFT JOIN logger_cells USING (file_name, column_no, column_name)
    GROUP BY 1, 2, 3
)
SELECT *, count(DISTINCT inferred_type) OVER (PARTITION BY column_name) > 1 AS type_drifts FROM inferred
