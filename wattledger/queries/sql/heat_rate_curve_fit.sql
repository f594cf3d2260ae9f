-- uses: rated_readings
WITH points AS (
    SELECT plant_id, rate, load_factor_pct AS x FROM rated_readings WHERE load_factor_pct > 0 AND load_factor_pct <= 100
),
lines AS (
    SELECT plant_id, count(*) AS readings, regr_slope(rate, x) AS slope, regr_intercept(rate, x) AS intercept
    FROM points
    GROUP BY plant_id
    HAVING readings >= 30 AND count(DISTINCT x) > 1
)
SELECT lines.*, intercept + 100 * slope AS full_load_heat_rate, sqrt(avg((rate - intercept - slope * x) ** 2)) AS rmse
FROM lines JOIN points USING (plant_id)
GROUP BY ALL
