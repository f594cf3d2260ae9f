-- uses: rated_readings
WITH dated AS (SELECT *, year(reading_timestamp)::INTEGER AS reading_year FROM rated_readings),
plants AS (SELECT reading_year, plant_id, count(*) AS readings, favg(rate) AS avg_heat_rate FROM dated GROUP BY ALL),
fleet AS (SELECT reading_year, favg(rate) AS fleet_avg_heat_rate FROM dated GROUP BY ALL)
SELECT *, round((avg_heat_rate - fleet_avg_heat_rate)::DECIMAL(38, 9), 2)::DOUBLE AS deviation,
    (rank() OVER (PARTITION BY reading_year ORDER BY abs(deviation) DESC))::INTEGER AS deviation_rank
FROM plants JOIN fleet USING (reading_year)
