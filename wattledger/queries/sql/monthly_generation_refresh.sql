SELECT plant_id, strftime(reading_timestamp, '%Y-%m') AS reading_ym, count(*) AS readings,
    count(*) FILTER (upper(status) IS DISTINCT FROM 'OFFLINE') AS available_readings,
    sum(if(mw_output < 0, 0, mw_output)::DECIMAL(24, 4) * 3)::DOUBLE AS total_energy_mwh,
    avg(heat_rate_btu_kwh) FILTER (heat_rate_btu_kwh BETWEEN 7000 AND 15000) AS avg_heat_rate_btu_kwh,
    max(CASE WHEN export_date <= '2024-01-15' THEN 1 WHEN export_date <= '2024-04-01' THEN 2 ELSE 3 END) AS last_run_no
FROM scada_plant_hourly
WHERE plant_id IS NOT NULL AND reading_timestamp IS NOT NULL
GROUP BY ALL
