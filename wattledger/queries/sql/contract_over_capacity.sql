-- uses: silver_contracts, silver_plant_master
SELECT contract_id, plant_id, c.client_id, contracted_capacity_mw, installed_capacity_mw,
    round(contracted_capacity_mw - installed_capacity_mw, 4) AS excess_mw
FROM silver_contracts c JOIN silver_plant_master p USING (plant_id)
WHERE c.is_current AND p.is_current AND contracted_capacity_mw > installed_capacity_mw
