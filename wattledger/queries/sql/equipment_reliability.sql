WITH failures AS (
    SELECT equipment_id, alarm_timestamp, max(duration_minutes) FILTER (duration_minutes >= 0) AS repair_minutes,
        epoch_us(alarm_timestamp)
            - lag(epoch_us(alarm_timestamp)) OVER (PARTITION BY equipment_id ORDER BY alarm_timestamp) AS gap
    FROM scada_equipment_alarms
    WHERE upper(severity) = 'CRITICAL' AND alarm_timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT equipment_id, alarms, count(alarm_timestamp) AS failures, max(alarm_timestamp) AS last_failure,
    avg(gap) / 3.6e9 AS mtbf_hours, avg(repair_minutes) / 60 AS mttr_hours
FROM (SELECT equipment_id, count(*) AS alarms FROM scada_equipment_alarms WHERE equipment_id IS NOT NULL GROUP BY 1)
LEFT JOIN failures USING (equipment_id)
GROUP BY ALL
