-- uses: gold_fact_generation, plant_day_tariffs
SELECT plant_id, strftime(reading_date, '%Y-%m') AS reading_ym, count(*) AS readings,
    sum(billed_revenue_estimate_usd::DECIMAL(24, 4))::DOUBLE AS current_revenue_usd,
    sum(round(energy_mwh::DECIMAL(24, 4) * tariff_usd_per_mwh::DECIMAL(14, 4), 2))::DOUBLE AS restated_revenue_usd,
    count(*) - count(contract_key) AS uncovered_readings,
    coalesce(sum(energy_mwh::DECIMAL(24, 4)) FILTER (contract_key IS NULL), 0)::DOUBLE AS uncovered_mwh,
    round(coalesce(restated_revenue_usd, 0) - coalesce(current_revenue_usd, 0), 2) AS restatement_usd
FROM gold_fact_generation LEFT JOIN plant_day_tariffs USING (plant_id, reading_date)
WHERE plant_id IS NOT NULL AND reading_date IS NOT NULL
GROUP BY 1, 2
