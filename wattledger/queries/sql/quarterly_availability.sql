-- uses: gold_fact_generation
SELECT plant_id, reading_year, quarter(reading_date)::INTEGER AS reading_quarter,
    round((100 * sum(is_available) / nullif(count(reading_id), 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS availability_factor_pct,
    sum(energy_mwh::DECIMAL(24, 4))::DOUBLE AS total_energy_mwh,
    sum(contracted_mwh::DECIMAL(24, 4))::DOUBLE AS total_contracted_mwh,
    round((100 * total_energy_mwh / nullif(total_contracted_mwh, 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS contracted_delivery_pct,
    availability_factor_pct < 95 AS below_threshold
FROM gold_fact_generation
WHERE plant_id IS NOT NULL AND reading_timestamp IS NOT NULL
GROUP BY 1, 2, 3
