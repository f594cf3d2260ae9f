-- uses: logger_line_classes, logger_cells
WITH bad AS (
    SELECT DISTINCT file_name, line_no, true AS has_bad_value FROM logger_cells
    WHERE is_first_of_name AND as_text IS NOT NULL AND (
        column_name = 'reading_timestamp' AND as_time IS NULL
        OR as_number IS NULL AND column_name IN (
            'mw_output', 'fuel_consumed_mscf', 'heat_rate_btu_kwh', 'load_factor_pct', 'frequency_hz', 'voltage_kv'
        )
    )
),
lines AS (
    SELECT *, ['reading_id', 'plant_id', 'reading_timestamp', 'mw_output', 'fuel_consumed_mscf', 'heat_rate_btu_kwh',
               'load_factor_pct', 'frequency_hz', 'voltage_kv', 'status'] AS expected
    FROM logger_line_classes LEFT JOIN bad USING (file_name, line_no)
)
SELECT file_name, len(header)::INTEGER AS header_columns, count(*) - 1 AS data_lines,
    count(*) FILTER (line_class = 'empty') AS empty_lines,
    count(*) FILTER (line_class = 'repeat') AS header_repeats,
    count(*) FILTER (line_class = 'malformed') AS malformed_lines,
    count(*) FILTER (line_class = 'accepted') AS accepted_lines,
    count(has_bad_value) AS lines_with_bad_values,
    coalesce(array_to_string(list_sort([n FOR n IN expected IF n NOT IN header]), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct([n FOR n IN header IF n NOT IN expected])), ','), '')
        AS extra_columns
FROM lines
GROUP BY file_name, header, expected
