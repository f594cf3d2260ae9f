-- uses: gold_dim_contracts
SELECT (row_number() OVER (ORDER BY contract_id, is_current, contract_key))::INTEGER AS row_no,
    contract_key, contract_id, client_name, tariff_usd_per_mwh, contract_status, is_current
FROM gold_dim_contracts
QUALIFY row_no <= 20
