SELECT * EXCLUDE (export_date) REPLACE (
        if(mw_output < 0, 0, mw_output) AS mw_output,
        if(heat_rate_btu_kwh BETWEEN 7000 AND 15000, heat_rate_btu_kwh, NULL) AS heat_rate_btu_kwh,
        if(frequency_hz BETWEEN 48 AND 52, frequency_hz, NULL) AS frequency_hz
    ),
    (if(mw_output < 0, 0, mw_output)::DECIMAL(24, 4) * 3)::DOUBLE AS energy_mwh,
    if(upper(status) = 'OFFLINE', 0, 1) AS is_available,
    CASE WHEN coalesce(load_factor_pct, 0) <= 0 THEN 'OFFLINE'
         WHEN load_factor_pct < 70 THEN 'BASE' WHEN load_factor_pct < 90 THEN 'MID' ELSE 'PEAK' END AS load_profile,
    reading_timestamp::DATE AS reading_date,
    hour(reading_timestamp)::INTEGER AS reading_hour,
    month(reading_timestamp)::INTEGER AS reading_month,
    year(reading_timestamp)::INTEGER AS reading_year
FROM scada_plant_hourly
