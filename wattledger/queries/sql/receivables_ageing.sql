WITH aged AS (
    SELECT *, upper(payment_status) = 'OUTSTANDING' AS is_open, DATE '2024-07-01' - invoice_date AS age,
        if(is_open, coalesce(total_invoice_usd, 0), 0)::DECIMAL(24, 4) AS owed
    FROM erp_invoices
)
SELECT client_id, count(*) FILTER (is_open) AS open_invoices,
    count(*) FILTER (is_open AND age > 30) AS overdue_invoices,
    sum(if(age <= 30, owed, 0))::DOUBLE AS not_due_usd,
    sum(if(age BETWEEN 31 AND 60, owed, 0))::DOUBLE AS days_31_60_usd,
    sum(if(age BETWEEN 61 AND 90, owed, 0))::DOUBLE AS days_61_90_usd,
    sum(if(age > 90, owed, 0))::DOUBLE AS over_90_usd,
    sum(if(age IS NULL, owed, 0))::DOUBLE AS undated_usd,
    avg(payment_date - invoice_date) FILTER (upper(payment_status) = 'PAID') AS avg_days_to_payment
FROM aged
GROUP BY client_id
