SELECT * EXCLUDE (export_date) REPLACE (
        if(volume_mscf > 0, volume_mscf, NULL) AS volume_mscf,
        if(total_cost_usd >= 0, total_cost_usd, NULL) AS total_cost_usd
    ),
    month(delivery_date)::INTEGER AS delivery_month,
    year(delivery_date)::INTEGER AS delivery_year
FROM erp_fuel_deliveries
