SELECT alarm_id, a.plant_id, alarm_timestamp, alarm_code,
    reading_id, reading_timestamp, mw_output, load_factor_pct, status
FROM (SELECT *, row_number() OVER () AS row_no FROM scada_equipment_alarms) a
LEFT JOIN scada_plant_hourly r
    ON r.plant_id = a.plant_id AND reading_timestamp BETWEEN alarm_timestamp - INTERVAL 6 HOUR AND alarm_timestamp
QUALIFY row_number() OVER (
    PARTITION BY row_no
    ORDER BY reading_timestamp DESC, reading_id DESC, mw_output DESC, load_factor_pct DESC, status DESC
) = 1
