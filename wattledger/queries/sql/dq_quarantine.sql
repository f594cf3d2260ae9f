SELECT 'silver_plant_master' AS dq_source, 'null_business_key' AS dq_reason,
    export_date + INTERVAL 2 HOUR AS dq_timestamp, * EXCLUDE (export_date)
FROM erp_plant_master
WHERE plant_id IS NULL
UNION ALL BY NAME
SELECT 'silver_contracts' AS dq_source,
    if(contract_id IS NULL OR tariff_usd_per_mwh < 0, 'null_key_or_negative_tariff', 'null_tariff') AS dq_reason,
    export_date + INTERVAL 2 HOUR AS dq_timestamp, * EXCLUDE (export_date)
FROM erp_contracts
WHERE contract_id IS NULL OR tariff_usd_per_mwh IS NULL OR tariff_usd_per_mwh < 0
