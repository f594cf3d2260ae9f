-- uses: gold_fact_generation
SELECT count(*) AS total_readings, sum(energy_mwh::DECIMAL(24, 4))::DOUBLE AS total_energy_mwh,
    min(reading_date) AS first_reading_date, max(reading_date) AS last_reading_date
FROM gold_fact_generation
