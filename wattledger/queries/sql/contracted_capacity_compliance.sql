-- uses: silver_plant_readings, silver_plant_master, silver_contracts
WITH promises AS (
    SELECT plant_id, reading_date, contract_id, contracted_capacity_mw::DECIMAL(24, 4) AS capacity
    FROM (SELECT DISTINCT plant_id, reading_date FROM silver_plant_readings) JOIN silver_contracts USING (plant_id)
    WHERE reading_date BETWEEN contract_start_date AND contract_end_date
    QUALIFY row_number() OVER (
        PARTITION BY plant_id, reading_date, contract_id
        ORDER BY if(effective_start_date <= reading_date, effective_start_date, NULL) DESC NULLS LAST,
            effective_start_date, skey
    ) = 1
),
days AS (
    SELECT plant_id, reading_date, sum(capacity) AS commitment, list(contract_id) AS contract_ids
    FROM promises GROUP BY ALL HAVING commitment > 0
),
ratings AS (
    SELECT plant_id AS rated_id, available_capacity_mw::DECIMAL(24, 4) AS rating, effective_end_date AS closes,
        coalesce(lag(effective_end_date) OVER (PARTITION BY plant_id ORDER BY effective_start_date), '-infinity')
            AS opens
    FROM silver_plant_master
)
SELECT plant_id, strftime(reading_date, '%Y-%m') AS reading_ym, count(*) AS readings,
    len(list_distinct(flatten(list(DISTINCT contract_ids)))) AS contracts,
    count(*) FILTER (rating < commitment) AS underrated_readings, count(*) FILTER (rating IS NULL) AS unrated_readings,
    (3 * sum(commitment) FILTER (mw_output IS NOT NULL))::DOUBLE AS committed_mwh,
    (3 * sum(mw_output::DECIMAL(24, 4)))::DOUBLE AS delivered_mwh,
    (3 * sum(greatest(commitment - mw_output::DECIMAL(24, 4), 0)) FILTER (mw_output IS NOT NULL))::DOUBLE
        AS shortfall_mwh
FROM silver_plant_readings JOIN days USING (plant_id, reading_date)
LEFT JOIN ratings ON rated_id = plant_id AND reading_date >= opens AND reading_date < closes
GROUP BY 1, 2
