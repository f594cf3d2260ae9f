WITH bills AS (
    SELECT upper(trim(supplier, ' ')) AS supplier, strftime(delivery_date, '%Y-%m') AS period,
        volume_mscf::DECIMAL(24, 4) AS volume, total_cost_usd::DECIMAL(24, 4) AS cost,
        cost - round(volume * unit_cost_usd_mscf::DECIMAL(14, 4), 2)::DECIMAL(24, 4) AS overcharge,
        volume > 0 AND cost >= 0 AS is_priced
    FROM erp_fuel_deliveries
)
SELECT supplier, period, count(*) AS deliveries, count(*) FILTER (is_priced) AS priced_deliveries,
    (sum(volume) FILTER (is_priced))::DOUBLE AS volume_mscf, (sum(cost) FILTER (is_priced))::DOUBLE AS cost_usd,
    cost_usd / volume_mscf AS price_usd_mscf, count(*) FILTER (abs(overcharge) > 0.01) AS mispriced_deliveries,
    coalesce(sum(overcharge) FILTER (overcharge > 0.01), 0)::DOUBLE AS overcharge_usd,
    coalesce(-sum(overcharge) FILTER (overcharge < -0.01), 0)::DOUBLE AS undercharge_usd
FROM bills
GROUP BY supplier, period
