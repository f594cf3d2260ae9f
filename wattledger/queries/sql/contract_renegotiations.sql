-- uses: silver_contracts
WITH held AS (
    SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY effective_start_date) AS turn
    FROM silver_contracts
    WHERE effective_end_date > effective_start_date
)
SELECT n.contract_id, n.effective_start_date AS changed_on,
    o.tariff_usd_per_mwh AS old_tariff, n.tariff_usd_per_mwh AS new_tariff,
    o.contracted_capacity_mw AS old_capacity_mw, n.contracted_capacity_mw AS new_capacity_mw,
    100 * (new_tariff - old_tariff) / nullif(old_tariff, 0) AS tariff_change_pct,
    round(n.annual_contracted_revenue_usd - o.annual_contracted_revenue_usd, 2) AS annual_revenue_change_usd
FROM held o JOIN held n ON n.contract_id = o.contract_id AND n.turn = o.turn + 1
WHERE old_tariff IS DISTINCT FROM new_tariff OR old_capacity_mw IS DISTINCT FROM new_capacity_mw
