SELECT count(*) AS total_readings,
    count(*) FILTER ((heat_rate_btu_kwh BETWEEN 7000 AND 15000) IS NOT TRUE) AS null_heat_rates,
    count(*) FILTER (upper(status) = 'OFFLINE') AS offline_readings,
    100 * offline_readings / nullif(total_readings, 0) AS offline_pct,
    offline_pct BETWEEN 1 AND 5 AS offline_is_typical
FROM scada_plant_hourly
