-- uses: metered_months
WITH invoiced AS (
    SELECT plant_id, billing_period AS period, count(*) AS invoices,
        sum(energy_delivered_mwh::DECIMAL(24, 4))::DOUBLE AS invoiced_mwh
    FROM erp_invoices
    WHERE plant_id IS NOT NULL AND regexp_full_match(billing_period, '\d{4}-(0[1-9]|1[0-2])')
    GROUP BY ALL
)
SELECT plant_id, period, coalesce(m.readings, 0) AS readings, coalesce(i.invoices, 0) AS invoices,
    metered_mwh, invoiced_mwh, round(coalesce(invoiced_mwh, 0) - coalesce(metered_mwh, 0), 4) AS gap_mwh,
    CASE WHEN i.invoices IS NULL THEN 'metered_only' WHEN m.readings IS NULL THEN 'invoiced_only'
         ELSE 'both' END AS coverage
FROM metered_months m FULL JOIN invoiced i USING (plant_id, period)
