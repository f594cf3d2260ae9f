WITH RECURSIVE links AS (
    SELECT DISTINCT client_id, plant_id FROM erp_contracts WHERE client_id IS NOT NULL AND plant_id IS NOT NULL
),
reach(client_id, plant_id) AS (
    FROM links
    UNION
    SELECT reach.client_id, onward.plant_id
    FROM reach JOIN links shared USING (plant_id) JOIN links onward ON onward.client_id = shared.client_id
)
SELECT reach.client_id, min(links.client_id) AS group_id, count(DISTINCT links.client_id) AS group_clients,
    count(DISTINCT plant_id) AS group_plants
FROM reach JOIN links USING (plant_id)
GROUP BY 1
