SELECT reading_id, plant_id, reading_timestamp, mw_output, status, count(*) AS open_alarms,
    count(*) - count(resolved_timestamp) AS unresolved_alarms
FROM (SELECT *, row_number() OVER () AS row_no FROM scada_plant_hourly)
JOIN scada_equipment_alarms USING (plant_id)
WHERE upper(severity) = 'CRITICAL' AND alarm_timestamp <= reading_timestamp
    AND reading_timestamp < coalesce(resolved_timestamp, 'infinity')
GROUP BY row_no, 1, 2, 3, 4, 5
