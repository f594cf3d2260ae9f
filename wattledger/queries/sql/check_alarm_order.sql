SELECT plant_id, count(*) AS alarms, count(*) FILTER (resolved_timestamp < alarm_timestamp) AS resolved_before_raised,
    resolved_before_raised > 0 AS has_warning
FROM scada_equipment_alarms
GROUP BY plant_id
