-- The arrival date and event time of every row of the four event feeds.
SELECT 'scada_plant_hourly' AS table_name, export_date, reading_timestamp AS event_time FROM scada_plant_hourly
UNION ALL SELECT 'scada_equipment_alarms', export_date, alarm_timestamp FROM scada_equipment_alarms
UNION ALL SELECT 'erp_invoices', export_date, invoice_date::TIMESTAMP FROM erp_invoices
UNION ALL SELECT 'erp_fuel_deliveries', export_date, delivery_date::TIMESTAMP FROM erp_fuel_deliveries
