SELECT * EXCLUDE (export_date), 'silver_plant_readings' AS dq_source, export_date + INTERVAL 2 HOUR AS dq_timestamp
FROM (
    SELECT *, 'negative_output' AS dq_reason FROM scada_plant_hourly WHERE mw_output < 0
    UNION ALL
    SELECT *, 'heat_rate_out_of_range' FROM scada_plant_hourly
    WHERE heat_rate_btu_kwh NOT BETWEEN 7000 AND 15000
        AND (heat_rate_btu_kwh = 0 AND upper(status) = 'OFFLINE') IS NOT TRUE
    UNION ALL
    SELECT *, 'frequency_out_of_range' FROM scada_plant_hourly WHERE frequency_hz NOT BETWEEN 48 AND 52
)
