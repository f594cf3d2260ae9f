-- uses: silver_plant_readings
SELECT plant_id, load_profile, count(*) AS readings FROM silver_plant_readings GROUP BY ALL
