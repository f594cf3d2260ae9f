-- uses: gold_fact_generation, gold_dim_plants
SELECT CASE WHEN grouping(region) = 1 THEN 'fleet' WHEN grouping(client_id) = 1 THEN 'region'
            WHEN grouping(plant_id) = 1 THEN 'client' ELSE 'plant' END AS grain,
    region, client_id, plant_id, coalesce(reading_ym, 'ALL') AS period,
    count(DISTINCT plant_id) AS plants, count(*) AS readings,
    sum(f.energy_mwh::DECIMAL(24, 4))::DOUBLE AS energy_mwh,
    sum(billed_revenue_estimate_usd::DECIMAL(24, 4))::DOUBLE AS estimated_revenue_usd,
    100 * avg(is_available) AS availability_pct,
    100 * sum(f.energy_mwh) / nullif(sum(theoretical_mwh), 0) AS capacity_factor_pct
FROM (
    SELECT f.*, region, client_id, strftime(reading_date, '%Y-%m') AS reading_ym
    FROM gold_fact_generation f JOIN gold_dim_plants USING (plant_key)
    WHERE reading_timestamp IS NOT NULL
) f
GROUP BY ROLLUP (region, client_id, plant_id), ROLLUP (reading_ym)
HAVING count(*) > 0
