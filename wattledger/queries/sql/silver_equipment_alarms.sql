SELECT * EXCLUDE (export_date)
    REPLACE (if(upper(severity) IN ('CRITICAL', 'WARNING', 'INFO'), upper(severity), 'UNKNOWN') AS severity),
    if(upper(severity) = 'CRITICAL', round(duration_minutes / 60, 3), 0) AS downtime_hrs,
    alarm_timestamp::DATE AS alarm_date,
    month(alarm_timestamp)::INTEGER AS alarm_month,
    year(alarm_timestamp)::INTEGER AS alarm_year
FROM scada_equipment_alarms
