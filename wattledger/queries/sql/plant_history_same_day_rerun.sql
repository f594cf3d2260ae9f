-- uses: silver_plant_master
WITH last_two AS (SELECT DISTINCT export_date FROM erp_plant_master ORDER BY 1 DESC LIMIT 2),
redated AS (
    SELECT *,
        if(effective_start_date IN (FROM last_two), (SELECT max(export_date) FROM last_two), effective_start_date)
            AS run_date
    FROM silver_plant_master
),
surviving AS (
    SELECT * FROM redated
    QUALIFY row_number() OVER (PARTITION BY plant_id, run_date ORDER BY effective_start_date DESC) = 1
)
SELECT sha256(plant_id || '||' || run_date) AS skey, plant_id, installed_capacity_mw, available_capacity_mw, _row_hash,
    run_date AS effective_start_date,
    lead(run_date, 1, DATE '9999-12-31') OVER in_turn AS effective_end_date,
    lead(run_date) OVER in_turn IS NULL AS is_current
FROM surviving
WINDOW in_turn AS (PARTITION BY plant_id ORDER BY run_date)
