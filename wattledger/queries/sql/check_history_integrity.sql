-- uses: silver_plant_master, silver_contracts
WITH versions(table_name, id, skey, opens, closes, is_current) AS (
    SELECT 'plant_master', plant_id, skey, effective_start_date, effective_end_date, is_current FROM silver_plant_master
    UNION ALL
    SELECT 'contracts', contract_id, skey, effective_start_date, effective_end_date, is_current FROM silver_contracts
),
compared AS (
    SELECT *, (
        SELECT max(o.closes) FROM versions o
        WHERE (o.table_name, o.id) = (v.table_name, v.id) AND o.opens < least(o.closes, v.opens) AND v.opens < v.closes
    ) AS covered_until, count(*) FILTER (is_current) OVER (PARTITION BY table_name, id) AS current_versions
    FROM versions v
)
SELECT table_name, count(DISTINCT id) AS keys, count(id) AS versions,
    count(DISTINCT id) FILTER (current_versions <> 1) AS keys_without_one_current,
    count(id) - count(DISTINCT skey) AS repeated_surrogate_keys,
    count(*) FILTER (opens < covered_until) AS "overlaps", count(*) FILTER (opens > covered_until) AS gaps,
    keys_without_one_current + repeated_surrogate_keys + "overlaps" = 0 AND (gaps = 0 OR table_name = 'contracts')
        AS passed
FROM (VALUES ('plant_master'), ('contracts')) histories(table_name) LEFT JOIN compared USING (table_name)
GROUP BY table_name
