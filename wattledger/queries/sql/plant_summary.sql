-- uses: gold_fact_monthly_performance
SELECT plant_id, avg(availability_factor_pct) AS avg_availability_pct,
    avg(capacity_factor_pct) AS avg_capacity_factor_pct,
    sum(total_energy_mwh::DECIMAL(24, 4))::DOUBLE AS total_mwh,
    sum(total_invoice_usd::DECIMAL(24, 4))::DOUBLE AS total_billed_usd
FROM gold_fact_monthly_performance
GROUP BY plant_id
