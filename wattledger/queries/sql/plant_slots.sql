-- Every 3-hour slot in which a plant reported, and whether all its readings were offline.
SELECT plant_id, time_bucket(INTERVAL 3 HOUR, reading_timestamp) AS slot,
    bool_and(upper(status) IS NOT DISTINCT FROM 'OFFLINE') AS is_offline
FROM scada_plant_hourly
WHERE plant_id IS NOT NULL AND reading_timestamp IS NOT NULL
GROUP BY ALL
