-- uses: silver_contracts, contract_snapshot_cleanse
WITH versions AS (
    SELECT *, EXISTS (
        FROM contract_snapshot_cleanse later
        WHERE later.contract_id = c.contract_id AND later.contract_start_date > c.contract_start_date
            AND later.export_date = (SELECT max(export_date) FROM erp_contracts)
    ) AS is_renewed
    FROM silver_contracts c
),
quarters AS (
    SELECT client_id, date_trunc('quarter', contract_end_date)::DATE AS quarter_start, count(*) AS contracts,
        coalesce(sum(contracted_capacity_mw::DECIMAL(24, 4)), 0) AS capacity,
        coalesce(sum(annual_contracted_revenue_usd::DECIMAL(24, 2)), 0) AS revenue,
        count(*) FILTER (is_renewed) AS renewed_contracts,
        coalesce(sum(annual_contracted_revenue_usd::DECIMAL(24, 2)) FILTER (is_renewed), 0) AS renewed
    FROM versions
    WHERE is_current AND (contract_end_date < '2024-07-01') IS NOT TRUE
    GROUP BY ALL
)
SELECT client_id, quarter_start, contracts, capacity::DOUBLE AS ending_capacity_mw,
    revenue::DOUBLE AS ending_revenue_usd, renewed_contracts, renewed::DOUBLE AS renewed_revenue_usd,
    (sum(revenue) OVER client - sum(revenue) OVER (client ORDER BY quarter_start NULLS LAST))::DOUBLE
        AS remaining_revenue_usd
FROM quarters
WINDOW client AS (PARTITION BY client_id)
