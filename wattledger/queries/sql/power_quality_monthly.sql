SELECT plant_id, strftime(reading_timestamp, '%Y-%m') AS reading_ym, count(*) AS running_readings,
    avg(hz) AS avg_frequency_hz, count(*) FILTER (hz NOT BETWEEN 49.8 AND 50.2) AS off_band_readings,
    100 * off_band_readings / nullif(count(hz), 0) AS off_band_pct,
    count(*) FILTER (frequency_hz NOT BETWEEN 48 AND 52) AS impossible_frequencies,
    min(voltage_kv) AS min_voltage_kv, avg(voltage_kv) AS avg_voltage_kv, max(voltage_kv) AS max_voltage_kv
FROM (SELECT *, if(frequency_hz BETWEEN 48 AND 52, frequency_hz, NULL) AS hz FROM scada_plant_hourly)
WHERE plant_id IS NOT NULL AND reading_timestamp IS NOT NULL AND upper(status) IS DISTINCT FROM 'OFFLINE'
GROUP BY 1, 2
