WITH used(table_name, plant_id) AS (
    SELECT 'scada_plant_hourly', plant_id FROM scada_plant_hourly
    UNION ALL SELECT 'scada_equipment_alarms', plant_id FROM scada_equipment_alarms
    UNION ALL SELECT 'erp_contracts', plant_id FROM erp_contracts
    UNION ALL SELECT 'erp_invoices', plant_id FROM erp_invoices
    UNION ALL SELECT 'erp_fuel_deliveries', plant_id FROM erp_fuel_deliveries
),
unmatched AS (
    SELECT table_name, plant_id, count(*) AS row_count FROM used ANTI JOIN erp_plant_master USING (plant_id)
    WHERE plant_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT min(p.plant_id) FROM erp_plant_master p
    WHERE upper(regexp_replace(p.plant_id, '[^A-Za-z0-9]', '', 'g'))
        = upper(regexp_replace(u.plant_id, '[^A-Za-z0-9]', '', 'g'))
) AS suggested_plant_id
FROM unmatched u
