WITH ids AS (
    SELECT reading_id, count(*) AS copies, count(DISTINCT r) > 1 AS has_conflict
    FROM (SELECT * EXCLUDE (export_date) FROM scada_plant_hourly) r
    GROUP BY reading_id
)
SELECT * FROM scada_plant_hourly JOIN ids USING (reading_id)
QUALIFY row_number() OVER (
    PARTITION BY reading_id
    ORDER BY export_date, plant_id, reading_timestamp, mw_output, fuel_consumed_mscf, heat_rate_btu_kwh,
        load_factor_pct, frequency_hz, voltage_kv, status
) = 1
