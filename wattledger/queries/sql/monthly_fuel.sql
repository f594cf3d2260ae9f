-- uses: silver_fuel_deliveries
SELECT plant_id, strftime(delivery_date, '%Y-%m') AS delivery_ym, count(*) AS deliveries,
    sum(volume_mscf::DECIMAL(24, 4))::DOUBLE AS total_fuel_mscf,
    sum(total_cost_usd::DECIMAL(24, 4))::DOUBLE AS total_fuel_cost_usd
FROM silver_fuel_deliveries
GROUP BY ALL
