-- uses: silver_plant_master
SELECT count(*) AS total_records, count(*) FILTER (is_current) AS current_records,
    count(*) FILTER (available_capacity_mw > installed_capacity_mw) AS capacity_anomalies,
    (SELECT count(plant_id) FROM erp_plant_master WHERE available_capacity_mw > installed_capacity_mw)
        AS source_anomalies,
    capacity_anomalies = 0 AS passed
FROM silver_plant_master
