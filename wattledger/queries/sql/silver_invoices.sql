SELECT * EXCLUDE (export_date) REPLACE (
        CASE upper(payment_status) WHEN 'PAID' THEN 'Paid' WHEN 'OUTSTANDING' THEN 'Outstanding' ELSE 'Unknown' END
            AS payment_status
    ),
    (payment_date - invoice_date)::INTEGER AS days_to_payment,
    (upper(payment_status) = 'OUTSTANDING' AND DATE '2024-07-01' - invoice_date > 30) IS TRUE AS is_overdue
FROM erp_invoices
