-- uses: gold_dim_contracts
SELECT count(*) AS total_versions, count(*) FILTER (is_current) AS active_versions,
    count(*) FILTER (NOT is_current) AS historical_versions,
    count(*) FILTER (contract_status = 'Expired') AS expired_versions,
    count(*) FILTER (contract_status = 'Superseded') AS superseded_versions,
    count(*) FILTER (is_current AND contract_end_date < '2024-07-01') AS active_past_end
FROM gold_dim_contracts
