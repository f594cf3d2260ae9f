-- uses: logger_readings
SELECT CASE WHEN header_date <= '2024-01-15' THEN 1 WHEN header_date <= '2024-04-01' THEN 2 ELSE 3 END AS run_no,
    reading_id, plant_id, reading_timestamp, mw_output, voltage_kv, ambient_temp_c, operator_note
FROM logger_readings
