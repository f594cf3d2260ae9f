-- The contract version that applied to a plant on each day with a reading.
-- uses: silver_contracts
SELECT plant_id, reading_date, skey AS contract_key, contract_id, tariff_usd_per_mwh
FROM (SELECT DISTINCT plant_id, reading_timestamp::DATE AS reading_date FROM scada_plant_hourly)
JOIN silver_contracts USING (plant_id)
WHERE reading_date BETWEEN contract_start_date AND contract_end_date
QUALIFY row_number() OVER (
    PARTITION BY plant_id, reading_date
    ORDER BY if(effective_start_date <= reading_date, effective_start_date, NULL) DESC NULLS LAST,
        effective_start_date, contract_id DESC, skey
) = 1
