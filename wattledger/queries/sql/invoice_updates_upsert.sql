WITH starting AS (
    SELECT * FROM erp_invoices
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY export_date DESC, contract_id, client_id, plant_id, billing_period, energy_delivered_mwh,
            capacity_charge_usd, energy_charge_usd, total_invoice_usd, invoice_date, payment_status, payment_date
    ) = 1
)
SELECT * EXCLUDE (export_date, change_id) REPLACE (
        CASE upper(payment_status) WHEN 'PAID' THEN 'Paid' WHEN 'OUTSTANDING' THEN 'Outstanding' ELSE 'Unknown' END
            AS payment_status
    ),
    change_id AS last_change_id
FROM (FROM starting UNION ALL BY NAME FROM erp_invoice_updates)
WHERE invoice_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY change_id DESC NULLS LAST) = 1
