-- The readings with a plant and a plausible heat rate.
SELECT *, heat_rate_btu_kwh AS rate FROM scada_plant_hourly
WHERE plant_id IS NOT NULL AND heat_rate_btu_kwh BETWEEN 7000 AND 15000
