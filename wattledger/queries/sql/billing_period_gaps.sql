WITH billed AS (
    SELECT *, try_cast(billing_period || '-01' AS DATE) AS day FROM erp_invoices
    WHERE contract_id IS NOT NULL AND regexp_full_match(billing_period, '\d{4}-(0[1-9]|1[0-2])')
),
calendar AS (
    SELECT contract_id, unnest(generate_series(min(day), max(day), INTERVAL 1 MONTH))::DATE AS day
    FROM billed GROUP BY contract_id
)
SELECT contract_id, strftime(day, '%Y-%m') AS billing_period,
    if(count(export_date) = 0, 'missing', 'repeated') AS finding, count(export_date) AS invoice_rows,
    count(DISTINCT invoice_id) AS distinct_invoices, sum(total_invoice_usd::DECIMAL(24, 4))::DOUBLE AS billed_usd
FROM calendar LEFT JOIN billed USING (contract_id, day)
GROUP BY contract_id, day
HAVING invoice_rows <> 1
