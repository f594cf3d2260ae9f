-- uses: plant_register_entries
WITH changes AS (
    SELECT * FROM plant_register_entries
    QUALIFY _row_hash IS DISTINCT FROM lag(_row_hash) OVER (PARTITION BY plant_id ORDER BY export_date)
)
SELECT sha256(plant_id || '||' || export_date) AS skey, * EXCLUDE (export_date),
    export_date AS effective_start_date,
    lead(export_date, 1, DATE '9999-12-31') OVER in_turn AS effective_end_date,
    lead(export_date) OVER in_turn IS NULL AS is_current
FROM changes
WINDOW in_turn AS (PARTITION BY plant_id ORDER BY export_date)
