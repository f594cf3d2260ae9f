-- One cleaned row per export and plant.
-- uses: plant_snapshot_cleanse
SELECT * FROM plant_snapshot_cleanse
QUALIFY row_number() OVER (PARTITION BY export_date, plant_id ORDER BY _row_hash, commissioning_date NULLS LAST) = 1
