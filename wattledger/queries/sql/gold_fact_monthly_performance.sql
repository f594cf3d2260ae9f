-- uses: gold_fact_generation, monthly_fuel, silver_invoices
WITH generation AS (
    SELECT plant_id, plant_key, contract_id, client_name, reading_year, reading_month,
        strftime(reading_date, '%Y-%m') AS reading_ym,
        sum(energy_mwh::DECIMAL(24, 4))::DOUBLE AS total_energy_mwh,
        sum(theoretical_mwh::DECIMAL(24, 4))::DOUBLE AS total_theoretical_mwh,
        sum(contracted_mwh::DECIMAL(24, 4))::DOUBLE AS total_contracted_mwh,
        round((100 * sum(is_available) / nullif(count(reading_id), 0))::DECIMAL(38, 10), 2)::DOUBLE
            AS availability_factor_pct,
        round((100 * total_energy_mwh / nullif(total_theoretical_mwh, 0))::DECIMAL(38, 10), 2)::DOUBLE
            AS capacity_factor_pct,
        round((100 * total_energy_mwh / nullif(total_contracted_mwh, 0))::DECIMAL(38, 10), 2)::DOUBLE
            AS contracted_delivery_pct,
        avg(load_factor_pct) AS avg_load_factor_pct,
        avg(heat_rate_btu_kwh) AS avg_heat_rate_btu_kwh,
        sum(billed_revenue_estimate_usd::DECIMAL(24, 4))::DOUBLE AS estimated_revenue_usd
    FROM gold_fact_generation
    GROUP BY 1, 2, 3, 4, 5, 6, 7
),
billing AS (
    SELECT plant_id, billing_period, sum(total_invoice_usd::DECIMAL(24, 4))::DOUBLE AS total_invoice_usd,
        arg_min(payment_status, list_position(['Outstanding', 'Unknown', 'Paid'], payment_status)) AS payment_status
    FROM silver_invoices
    GROUP BY ALL
)
SELECT g.*, total_invoice_usd, payment_status, total_fuel_mscf, total_fuel_cost_usd,
    round((total_fuel_cost_usd / nullif(total_energy_mwh, 0))::DECIMAL(38, 10), 2)::DOUBLE AS fuel_cost_per_mwh
FROM generation g
LEFT JOIN billing b ON b.plant_id = g.plant_id AND billing_period = reading_ym
LEFT JOIN monthly_fuel f ON f.plant_id = g.plant_id AND delivery_ym = reading_ym
