WITH periods AS (
    SELECT client_id, billing_period, coalesce(sum(total_invoice_usd::DECIMAL(24, 4)), 0) AS billed,
        coalesce(sum(total_invoice_usd::DECIMAL(24, 4)) FILTER (upper(payment_status) = 'PAID'), 0) AS collected
    FROM erp_invoices
    WHERE regexp_full_match(billing_period, '\d{4}-(0[1-9]|1[0-2])')
    GROUP BY ALL
)
SELECT client_id, billing_period, billed::DOUBLE AS billed_usd, collected::DOUBLE AS collected_usd,
    (billed - collected)::DOUBLE AS gap_usd, (sum(billed) OVER so_far)::DOUBLE AS ytd_billed_usd,
    (sum(collected) OVER so_far)::DOUBLE AS ytd_collected_usd,
    (sum(billed - collected) OVER so_far)::DOUBLE AS ytd_gap_usd
FROM periods
WINDOW so_far AS (PARTITION BY client_id, billing_period[:4] ORDER BY billing_period)
