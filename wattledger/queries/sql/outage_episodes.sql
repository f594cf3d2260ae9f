-- uses: plant_slots
WITH offline AS (SELECT plant_id, slot, slot + INTERVAL 3 HOUR AS slot_end FROM plant_slots WHERE is_offline),
starts(plant_id, outage_start) AS (SELECT plant_id, slot FROM offline EXCEPT SELECT plant_id, slot_end FROM offline),
ends AS (SELECT plant_id, slot_end FROM offline EXCEPT SELECT plant_id, slot FROM offline),
outages AS (
    SELECT plant_id, outage_start, min(slot_end) AS outage_end
    FROM starts JOIN ends USING (plant_id)
    WHERE slot_end > outage_start
    GROUP BY ALL
)
SELECT o.*, date_diff('hour', outage_start, outage_end)::INTEGER AS outage_hours,
    count(alarm_timestamp) AS critical_alarms,
    first(alarm_code ORDER BY alarm_timestamp, alarm_code NULLS LAST) AS first_alarm_code
FROM outages o
LEFT JOIN scada_equipment_alarms a ON a.plant_id = o.plant_id AND upper(severity) = 'CRITICAL'
    AND alarm_timestamp >= outage_start - INTERVAL 3 HOUR AND alarm_timestamp < outage_end
GROUP BY 1, 2, 3
