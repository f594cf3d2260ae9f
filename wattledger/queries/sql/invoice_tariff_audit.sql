-- uses: audited_invoices
SELECT invoice_id, contract_id, billing_period, energy_delivered_mwh, energy_charge_usd, contract_key,
    tariff_usd_per_mwh, expected::DOUBLE AS expected_charge_usd, gap::DOUBLE AS gap_usd, abs(gap) > 0.01 AS is_mismatch
FROM audited_invoices
