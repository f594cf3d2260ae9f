-- uses: logger_readings
WITH inserted AS (
    SELECT *, 'logger' AS origin FROM logger_readings ANTI JOIN scada_plant_hourly USING (reading_id)
    WHERE reading_id IS NOT NULL AND plant_id IS NOT NULL AND reading_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY reading_id ORDER BY file_name, reading_timestamp, plant_id, mw_output, status
    ) = 1
)
SELECT reading_id, plant_id, reading_timestamp, if(r.mw_output < 0, 0, r.mw_output) AS mw_output,
    3 * if(r.mw_output < 0, 0, r.mw_output) AS energy_mwh, status, origin
FROM (SELECT *, 'live' AS origin FROM scada_plant_hourly UNION ALL BY NAME FROM inserted) r
