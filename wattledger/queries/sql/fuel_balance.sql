WITH burnt AS (
    SELECT plant_id, strftime(reading_timestamp, '%Y-%m') AS period, sum(fuel_consumed_mscf::DECIMAL(24, 4)) AS used
    FROM scada_plant_hourly GROUP BY ALL
),
received AS (
    SELECT plant_id, strftime(delivery_date, '%Y-%m') AS period,
        sum(volume_mscf::DECIMAL(24, 4)) FILTER (volume_mscf > 0) AS got
    FROM erp_fuel_deliveries GROUP BY ALL
)
SELECT plant_id, period, coalesce(got, 0)::DOUBLE AS delivered_mscf, coalesce(used, 0)::DOUBLE AS consumed_mscf,
    (coalesce(got, 0) - coalesce(used, 0))::DOUBLE AS balance_mscf,
    (sum(coalesce(got, 0) - coalesce(used, 0)) OVER (PARTITION BY plant_id ORDER BY period))::DOUBLE
        AS running_balance_mscf
FROM burnt FULL JOIN received USING (plant_id, period)
WHERE plant_id IS NOT NULL AND period IS NOT NULL
