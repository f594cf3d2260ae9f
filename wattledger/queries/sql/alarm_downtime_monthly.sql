WITH months AS (
    SELECT *, unnest(generate_series(date_trunc('month', alarm_timestamp), resolved_timestamp, INTERVAL 1 MONTH)) AS m
    FROM scada_equipment_alarms
    WHERE plant_id IS NOT NULL AND upper(severity) = 'CRITICAL' AND resolved_timestamp > alarm_timestamp
),
pieces AS (
    SELECT plant_id, strftime(m, '%Y-%m') AS period, epoch_us(greatest(alarm_timestamp, m)) AS opens,
        epoch_us(least(resolved_timestamp, m + INTERVAL 1 MONTH)) AS closes
    FROM months
    WHERE closes > opens
),
swept AS (
    SELECT *, max(closes) OVER (
        PARTITION BY plant_id, period ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_until
    FROM pieces
)
SELECT plant_id, period, count(*) AS alarms, sum(closes - opens) / 3.6e9 AS summed_alarm_hrs,
    sum(greatest(closes - greatest(opens, covered_until), 0)) / 3.6e9 AS downtime_hrs
FROM swept
GROUP BY ALL
