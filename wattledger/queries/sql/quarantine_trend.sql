-- uses: dq_quarantine, quarantine_readings
WITH rejected AS (
    SELECT dq_timestamp::DATE AS dq_date, dq_source, dq_reason, count(*) AS rejected_rows
    FROM (FROM dq_quarantine UNION ALL BY NAME FROM quarantine_readings)
    GROUP BY ALL
),
arrived(dq_date, dq_source, arrived_rows) AS (
    SELECT export_date, 'silver_plant_master', count(*) FROM erp_plant_master GROUP BY 1
    UNION ALL SELECT export_date, 'silver_contracts', count(*) FROM erp_contracts GROUP BY 1
    UNION ALL SELECT export_date, 'silver_plant_readings', count(*) FROM scada_plant_hourly GROUP BY 1
)
SELECT *, 100 * rejected_rows / arrived_rows AS rejected_pct,
    (sum(rejected_rows) OVER (PARTITION BY dq_source, dq_reason ORDER BY dq_date))::BIGINT AS rejected_to_date
FROM rejected JOIN arrived USING (dq_date, dq_source)
