-- uses: silver_plant_master, silver_contracts
SELECT c.skey AS contract_key, contract_id, c.client_id, c.client_name, c.plant_id,
    plant_name, location AS plant_location, region AS plant_region,
    contract_type, contracted_capacity_mw, tariff_usd_per_mwh, contract_start_date, contract_end_date,
    contract_duration_years, annual_contracted_revenue_usd, billing_cycle, currency,
    CASE WHEN c.is_current THEN 'Active' WHEN contract_end_date < DATE '2024-07-01' THEN 'Expired'
         ELSE 'Superseded' END AS contract_status,
    if(c.is_current, round((contract_end_date - DATE '2024-07-01') / 30.44, 1), NULL)::DOUBLE AS months_remaining,
    c.effective_start_date, c.effective_end_date, c.is_current
FROM silver_contracts c
LEFT JOIN silver_plant_master p ON p.plant_id = c.plant_id AND p.is_current
