-- Readings, energy and offline readings per plant and month.
-- uses: silver_plant_readings
SELECT plant_id, strftime(reading_date, '%Y-%m') AS period, count(*) AS readings,
    sum(energy_mwh::DECIMAL(24, 4))::DOUBLE AS metered_mwh, count(*) FILTER (is_available = 0) AS offline
FROM silver_plant_readings
WHERE plant_id IS NOT NULL AND reading_date IS NOT NULL
GROUP BY ALL
