WITH runs(run_no, cutoff) AS (VALUES (1, DATE '2024-01-15'), (2, DATE '2024-04-01'), (3, DATE '9999-12-31')),
names(table_name) AS (VALUES ('plant_readings'), ('equipment_alarms'), ('fuel_deliveries')),
events(table_name, export_date, event_time, measure) AS (
    SELECT 'plant_readings', export_date, reading_timestamp, 3 * if(mw_output < 0, 0, mw_output)
    FROM scada_plant_hourly
    UNION ALL
    SELECT 'equipment_alarms', export_date, alarm_timestamp,
        if(upper(severity) = 'CRITICAL', round(duration_minutes / 60, 3), 0)
    FROM scada_equipment_alarms
    UNION ALL
    SELECT 'fuel_deliveries', export_date, delivery_date::TIMESTAMP, if(total_cost_usd >= 0, total_cost_usd, NULL)
    FROM erp_fuel_deliveries
),
marks AS (
    SELECT *, lag(watermark) OVER (PARTITION BY table_name ORDER BY run_no) AS previous
    FROM (
        SELECT *, (SELECT max(event_time) FROM events e
                   WHERE e.table_name = names.table_name AND export_date <= cutoff) AS watermark
        FROM runs, names
    )
)
SELECT run_no, m.table_name, count(export_date) AS rows_appended,
    (sum(count(export_date)) OVER so_far)::BIGINT AS total_rows, watermark,
    (sum(sum(measure::DECIMAL(24, 4))) OVER so_far)::DOUBLE AS measure_total
FROM marks m
LEFT JOIN events e
    ON e.table_name = m.table_name AND export_date <= cutoff AND (previous IS NULL OR event_time > previous)
GROUP BY run_no, m.table_name, watermark
WINDOW so_far AS (PARTITION BY m.table_name ORDER BY run_no)
