-- uses: contract_snapshot_cleanse
WITH terms AS (
    SELECT * FROM contract_snapshot_cleanse
    QUALIFY row_number() OVER (
        PARTITION BY export_date, contract_id, contract_start_date
        ORDER BY _row_hash, plant_id, client_id, client_name, contract_type
    ) = 1
),
live AS (
    SELECT * FROM terms
    QUALIFY row_number() OVER (
        PARTITION BY export_date, contract_id
        ORDER BY if(contract_start_date <= export_date, contract_start_date, NULL) DESC NULLS LAST, contract_start_date
    ) = 1
),
opened AS (
    SELECT * FROM live
    QUALIFY _row_hash IS DISTINCT FROM lag(_row_hash) OVER (PARTITION BY contract_id ORDER BY export_date)
),
earlier AS (
    SELECT terms.* FROM terms JOIN live USING (export_date, contract_id)
    WHERE terms.contract_start_date < live.contract_start_date
),
backdated AS (
    SELECT *,
        export_date = (SELECT min(export_date) FROM terms t WHERE t.contract_id = e.contract_id) AS is_first_run,
        (SELECT min(contract_start_date) FROM terms t
         WHERE t.contract_id = e.contract_id AND t.export_date = e.export_date
            AND t.contract_start_date > e.contract_start_date) AS next_start
    FROM earlier e
    WHERE NOT EXISTS (
        SELECT 1 FROM (FROM opened UNION ALL FROM earlier) s
        WHERE s.contract_id = e.contract_id AND s.contract_start_date = e.contract_start_date
            AND s.export_date < e.export_date
    )
)
SELECT sha256(contract_id || '||' || export_date) AS skey, * EXCLUDE (export_date),
    export_date AS effective_start_date,
    lead(export_date, 1, DATE '9999-12-31') OVER in_turn AS effective_end_date,
    lead(export_date) OVER in_turn IS NULL AS is_current
FROM opened
WINDOW in_turn AS (PARTITION BY contract_id ORDER BY export_date)
UNION ALL
SELECT sha256(contract_id || '||' || contract_start_date || '||history'),
    * EXCLUDE (export_date, is_first_run, next_start),
    if(is_first_run, contract_start_date, export_date), if(is_first_run, next_start, export_date), false
FROM backdated
