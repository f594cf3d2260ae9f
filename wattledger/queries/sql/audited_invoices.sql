-- Every invoice row with the contract version of its period and the charge that follows from it.
-- uses: silver_contracts
WITH dated AS (
    SELECT *, row_number() OVER () AS row_no,
        if(regexp_full_match(billing_period, '\d{4}-(0[1-9]|1[0-2])'), try_cast(billing_period || '-01' AS DATE), NULL)
            AS day
    FROM erp_invoices
)
SELECT i.*, skey AS contract_key, tariff_usd_per_mwh,
    round(energy_delivered_mwh::DECIMAL(24, 4) * tariff_usd_per_mwh::DECIMAL(14, 4), 2) AS expected,
    energy_charge_usd::DECIMAL(24, 4) - expected::DECIMAL(24, 4) AS gap
FROM dated i
LEFT JOIN silver_contracts c ON c.contract_id = i.contract_id AND day BETWEEN contract_start_date AND contract_end_date
QUALIFY row_number() OVER (
    PARTITION BY row_no
    ORDER BY if(effective_start_date <= day, effective_start_date, NULL) DESC NULLS LAST, effective_start_date, skey
) = 1
