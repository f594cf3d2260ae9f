WITH codes AS (
    SELECT plant_id, alarm_code, count(*) AS alarms,
        sum(if(duration_minutes > 0, duration_minutes, 0))::BIGINT AS downtime_minutes
    FROM scada_equipment_alarms
    WHERE plant_id IS NOT NULL AND alarm_code IS NOT NULL AND upper(severity) = 'CRITICAL'
    GROUP BY ALL
)
SELECT plant_id,
    (row_number() OVER (PARTITION BY plant_id ORDER BY downtime_minutes DESC, alarms DESC, alarm_code))::INTEGER
        AS code_rank,
    alarm_code, alarms, downtime_minutes,
    100 * downtime_minutes / nullif(sum(downtime_minutes) OVER (PARTITION BY plant_id), 0) AS downtime_share_pct
FROM codes
QUALIFY code_rank <= 3
