-- uses: rated_readings
WITH RECURSIVE remaining(plant_id, ticks, turn) AS (
    SELECT plant_id, (rate * 10000)::HUGEINT, 0 FROM rated_readings
    UNION ALL
    SELECT plant_id, ticks, turn + 1
    FROM (
        SELECT *, count(*) OVER plant AS n, sum(ticks) OVER plant AS s, sum(ticks * ticks) OVER plant AS q,
            (n * ticks - s) * (n * ticks - s) > 9 * (n * q - s * s) AS is_outlier
        FROM remaining
        WINDOW plant AS (PARTITION BY plant_id)
    )
    QUALIFY bool_or(is_outlier) OVER (PARTITION BY plant_id) AND NOT is_outlier
)
SELECT plant_id, max(count(*)) OVER (PARTITION BY plant_id) AS readings, count(*) AS kept_readings, turn AS rounds,
    avg(ticks / 10000) AS baseline_heat_rate, stddev_pop(ticks / 10000) AS baseline_stddev
FROM remaining
GROUP BY plant_id, turn
QUALIFY turn = max(turn) OVER (PARTITION BY plant_id)
