WITH keys(table_name, id, copies, variants) AS (
    SELECT 'scada_plant_hourly', reading_id, count(*), count(DISTINCT r)
    FROM (SELECT * EXCLUDE (export_date) FROM scada_plant_hourly) r GROUP BY 2
    UNION ALL
    SELECT 'scada_equipment_alarms', alarm_id, count(*), count(DISTINCT r)
    FROM (SELECT * EXCLUDE (export_date) FROM scada_equipment_alarms) r GROUP BY 2
    UNION ALL
    SELECT 'erp_plant_master', plant_id, count(*), count(DISTINCT r) FROM erp_plant_master r GROUP BY 2, export_date
    UNION ALL
    SELECT 'erp_contracts', contract_id, count(*), count(DISTINCT r) FROM erp_contracts r GROUP BY 2, export_date
    UNION ALL
    SELECT 'erp_invoices', invoice_id, count(*), count(DISTINCT r)
    FROM (SELECT * EXCLUDE (export_date) FROM erp_invoices) r GROUP BY 2
    UNION ALL
    SELECT 'erp_fuel_deliveries', delivery_id, count(*), count(DISTINCT r)
    FROM (SELECT * EXCLUDE (export_date) FROM erp_fuel_deliveries) r GROUP BY 2
    UNION ALL
    SELECT unnest(['scada_plant_hourly', 'scada_equipment_alarms', 'erp_plant_master', 'erp_contracts',
                   'erp_invoices', 'erp_fuel_deliveries']), NULL, 0, 0
)
SELECT table_name, sum(copies)::BIGINT AS total_rows, sum(if(id IS NULL, copies, 0))::BIGINT AS null_key_rows,
    count(id) AS distinct_keys, count(id) FILTER (copies > 1) AS repeated_keys,
    count(id) FILTER (variants > 1) AS conflicting_keys, max(if(id IS NULL, 0, copies)) AS max_rows_per_key
FROM keys
GROUP BY table_name
