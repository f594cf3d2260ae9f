-- uses: audited_invoices, metered_months
SELECT i.plant_id, billing_period, count(*) AS invoices,
    sum(total_invoice_usd::DECIMAL(24, 4))::DOUBLE AS billed_usd,
    sum(capacity_charge_usd::DECIMAL(24, 4))::DOUBLE AS capacity_usd,
    sum(expected)::DOUBLE AS energy_at_tariff_usd, sum(gap)::DOUBLE AS tariff_error_usd,
    sum((total_invoice_usd - capacity_charge_usd - energy_charge_usd)::DECIMAL(24, 4))::DOUBLE AS unexplained_usd,
    sum(energy_delivered_mwh::DECIMAL(24, 4))::DOUBLE AS invoiced_mwh,
    metered_mwh, coalesce(offline, 0) AS offline_readings
FROM audited_invoices i LEFT JOIN metered_months m ON m.plant_id = i.plant_id AND period = billing_period
WHERE i.plant_id IS NOT NULL AND total_invoice_usd + capacity_charge_usd + gap IS NOT NULL
GROUP BY ALL
