-- uses: silver_plant_master, gold_dim_plants, gold_fact_generation
WITH gates(gate, rows_checked, violations) AS (
    SELECT 'capacity_within_installed', count(*), count(*) FILTER (available_capacity_mw > installed_capacity_mw)
    FROM silver_plant_master
    UNION ALL SELECT 'plants_have_contract', count(*), count(*) - count(contract_id) FROM gold_dim_plants
    UNION ALL SELECT 'facts_have_plant_key', count(*), count(*) - count(plant_key) FROM gold_fact_generation
)
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS published FROM gates
