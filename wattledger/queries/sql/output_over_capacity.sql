-- uses: silver_plant_master
WITH versions AS (
    SELECT *, effective_start_date = min(effective_start_date) OVER (PARTITION BY plant_id) AS is_first
    FROM silver_plant_master
)
SELECT reading_id, plant_id, reading_timestamp, mw_output, skey AS plant_key, installed_capacity_mw,
    round(mw_output - installed_capacity_mw, 4) AS excess_mw
FROM scada_plant_hourly JOIN versions USING (plant_id)
WHERE (is_first OR reading_timestamp::DATE >= effective_start_date) AND reading_timestamp::DATE < effective_end_date
    AND mw_output > installed_capacity_mw
