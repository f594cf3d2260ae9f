-- uses: silver_plant_master, silver_contracts
SELECT p.skey AS plant_key, p.* EXCLUDE (skey, _row_hash, effective_start_date, effective_end_date, is_current),
    contract_id, contract_type, contracted_capacity_mw, tariff_usd_per_mwh, contract_start_date, contract_end_date,
    annual_contracted_revenue_usd,
    round((100 * contracted_capacity_mw / nullif(installed_capacity_mw, 0))::DECIMAL(38, 10), 1)::DOUBLE
        AS utilisation_capacity_pct
FROM silver_plant_master p
LEFT JOIN silver_contracts c ON c.plant_id = p.plant_id AND c.is_current
WHERE p.is_current
QUALIFY row_number() OVER (PARTITION BY p.plant_id ORDER BY contract_start_date DESC NULLS LAST, contract_id DESC) = 1
