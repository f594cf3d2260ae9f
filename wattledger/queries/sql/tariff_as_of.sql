-- uses: silver_plant_readings, plant_day_tariffs
SELECT reading_id, plant_id, reading_timestamp, contract_key, contract_id, tariff_usd_per_mwh
FROM silver_plant_readings LEFT JOIN plant_day_tariffs USING (plant_id, reading_date)
