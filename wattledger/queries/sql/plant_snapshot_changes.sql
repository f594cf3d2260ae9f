-- uses: plant_register_entries
WITH previous AS (
    SELECT * REPLACE (
        (SELECT min(export_date) FROM erp_plant_master m WHERE m.export_date > e.export_date) AS export_date
    )
    FROM plant_register_entries e
)
SELECT export_date, plant_id,
    CASE WHEN o._row_hash IS NULL THEN 'added' WHEN n._row_hash IS NULL THEN 'removed'
         WHEN o._row_hash <> n._row_hash THEN 'changed'
         WHEN o.commissioning_date IS DISTINCT FROM n.commissioning_date THEN 'untracked' END AS change_type,
    o._row_hash AS old_row_hash, n._row_hash AS new_row_hash,
    if(change_type IN ('added', 'removed'), NULL, concat_ws(',',
        if(o.available_capacity_mw IS DISTINCT FROM n.available_capacity_mw, 'available_capacity_mw', NULL),
        if(o.client_id IS DISTINCT FROM n.client_id, 'client_id', NULL),
        if(o.client_name IS DISTINCT FROM n.client_name, 'client_name', NULL),
        if(o.commissioning_date IS DISTINCT FROM n.commissioning_date, 'commissioning_date', NULL),
        if(o.fuel_type IS DISTINCT FROM n.fuel_type, 'fuel_type', NULL),
        if(o.installed_capacity_mw IS DISTINCT FROM n.installed_capacity_mw, 'installed_capacity_mw', NULL),
        if(o.last_upgrade_date IS DISTINCT FROM n.last_upgrade_date, 'last_upgrade_date', NULL),
        if(o.location IS DISTINCT FROM n.location, 'location', NULL),
        if(o.plant_name IS DISTINCT FROM n.plant_name, 'plant_name', NULL),
        if(o.region IS DISTINCT FROM n.region, 'region', NULL)
    )) AS changed_columns
FROM previous o FULL JOIN plant_register_entries n USING (export_date, plant_id)
WHERE export_date IS NOT NULL AND change_type IS NOT NULL
