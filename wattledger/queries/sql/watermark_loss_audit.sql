-- uses: feed_event_times
WITH judged AS (
    SELECT *, max(event_time) OVER (
        PARTITION BY table_name ORDER BY export_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS watermark_before
    FROM feed_event_times
)
SELECT table_name, export_date, watermark_before, count(*) AS arrived_rows,
    count(*) FILTER (watermark_before IS NULL OR event_time > watermark_before) AS loaded_rows,
    count(*) FILTER (event_time = watermark_before) AS tied_rows,
    count(*) FILTER (event_time < watermark_before) AS late_rows,
    arrived_rows - loaded_rows - tied_rows - late_rows AS null_time_rows
FROM judged
GROUP BY 1, 2, 3
