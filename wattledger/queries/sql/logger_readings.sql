-- One typed row per accepted logger line.
-- uses: logger_cells
SELECT file_name, line_no, header_date,
    max(as_text) FILTER (column_name = 'reading_id') AS reading_id,
    max(as_text) FILTER (column_name = 'plant_id') AS plant_id,
    max(as_time) FILTER (column_name = 'reading_timestamp') AS reading_timestamp,
    max(as_number) FILTER (column_name = 'mw_output') AS mw_output,
    max(as_number) FILTER (column_name = 'fuel_consumed_mscf') AS fuel_consumed_mscf,
    max(as_number) FILTER (column_name = 'heat_rate_btu_kwh') AS heat_rate_btu_kwh,
    max(as_number) FILTER (column_name = 'load_factor_pct') AS load_factor_pct,
    max(as_number) FILTER (column_name = 'frequency_hz') AS frequency_hz,
    max(as_number) FILTER (column_name = 'voltage_kv') AS voltage_kv,
    max(as_text) FILTER (column_name = 'status') AS status,
    max(as_number) FILTER (column_name = 'ambient_temp_c') AS ambient_temp_c,
    max(as_text) FILTER (column_name = 'operator_note') AS operator_note
FROM logger_cells
WHERE is_first_of_name
GROUP BY ALL
