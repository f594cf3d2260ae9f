-- uses: metered_months, monthly_fuel
WITH billing AS (
    SELECT plant_id, billing_period AS period, sum(total_invoice_usd::DECIMAL(24, 4))::DOUBLE AS total_invoice_usd
    FROM erp_invoices GROUP BY ALL
)
SELECT m.plant_id, period AS reading_ym, metered_mwh AS total_energy_mwh, total_invoice_usd, total_fuel_cost_usd,
    total_invoice_usd / nullif(metered_mwh, 0) AS revenue_per_mwh,
    (total_invoice_usd - total_fuel_cost_usd) / nullif(metered_mwh, 0) AS margin_per_mwh
FROM metered_months m
LEFT JOIN billing USING (plant_id, period)
LEFT JOIN monthly_fuel f ON f.plant_id = m.plant_id AND delivery_ym = period
