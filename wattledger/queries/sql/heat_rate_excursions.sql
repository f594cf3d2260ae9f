-- uses: rated_readings
SELECT reading_id, plant_id, reading_timestamp, heat_rate_btu_kwh, count(*) OVER past_week AS baseline_readings,
    avg(rate) OVER past_week AS baseline_heat_rate, 100 * (rate - baseline_heat_rate) / baseline_heat_rate AS excess_pct
FROM rated_readings
WHERE reading_timestamp IS NOT NULL
WINDOW past_week AS (
    PARTITION BY plant_id ORDER BY reading_timestamp
    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY baseline_readings >= 8
    AND rate::DECIMAL(18, 4) * baseline_readings > 1.05 * sum(rate::DECIMAL(18, 4)) OVER past_week
