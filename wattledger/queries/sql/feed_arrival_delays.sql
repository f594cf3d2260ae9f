-- uses: feed_event_times
WITH delays AS (
    SELECT table_name, (export_date - event_time::DATE)::INTEGER AS delay_days,
        cume_dist() OVER (PARTITION BY table_name ORDER BY export_date - event_time::DATE) AS arrived_share
    FROM feed_event_times
    WHERE event_time IS NOT NULL
)
SELECT table_name, delay_days, count(*) AS arrived_rows, 100 * max(arrived_share) AS arrived_pct
FROM delays
GROUP BY ALL
