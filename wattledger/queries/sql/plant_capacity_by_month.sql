-- uses: silver_plant_master
WITH days AS (
    SELECT unnest(generate_series(min(export_date), max(export_date), INTERVAL 1 DAY))::DATE AS day
    FROM erp_plant_master
)
SELECT plant_id, strftime(day, '%Y-%m') AS period, count(*)::INTEGER AS days_in_force,
    count(DISTINCT skey)::INTEGER AS versions, avg(installed_capacity_mw) AS avg_installed_mw,
    avg(available_capacity_mw) AS avg_available_mw, min(available_capacity_mw) AS min_available_mw
FROM silver_plant_master JOIN days ON day >= effective_start_date AND day < effective_end_date
GROUP BY ALL
