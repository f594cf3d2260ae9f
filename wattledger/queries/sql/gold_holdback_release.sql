-- A version that was current on a night began by then and ended after it; earlier terms were never current.
-- uses: silver_plant_master, silver_contracts
WITH runs(run_no, night) AS (VALUES (1, DATE '2024-01-15'), (2, DATE '2024-04-01'), (3, DATE '9999-12-30')),
plants AS (
    SELECT run_no, p.plant_id, if(contract_id IS NULL, 'no_contract', 'published') AS known_as, tariff_usd_per_mwh
    FROM runs JOIN silver_plant_master p ON p.effective_start_date <= night AND night < p.effective_end_date
    LEFT JOIN silver_contracts c
        ON c.plant_id = p.plant_id AND c.effective_start_date <= night AND night < c.effective_end_date
        AND c.skey = sha256(contract_id || '||' || c.effective_start_date)
    QUALIFY row_number() OVER (
        PARTITION BY run_no, p.plant_id ORDER BY contract_start_date DESC NULLS LAST, contract_id DESC
    ) = 1
),
seen AS (
    SELECT run_no, plant_id, coalesce(known_as, 'unknown_plant') AS state, count(*) AS readings, sum(energy) AS mwh,
        sum(round(energy * tariff_usd_per_mwh::DECIMAL(14, 4), 2)) AS revenue
    FROM runs
    JOIN (SELECT *, (if(mw_output < 0, 0, mw_output)::DECIMAL(20, 4) * 3)::DECIMAL(24, 4) AS energy
          FROM scada_plant_hourly) ON export_date <= night
    LEFT JOIN plants USING (run_no, plant_id)
    GROUP BY 1, 2, 3
),
split AS (SELECT *, if(state = 'published', 0, readings) AS held FROM seen)
SELECT run_no, plant_id, state, readings - held AS published_readings, held AS held_readings,
    if(held = 0, lag(held, 1, 0) OVER (PARTITION BY plant_id ORDER BY run_no), 0) AS released_readings,
    revenue::DOUBLE AS published_revenue_usd, if(held > 0, mwh, NULL)::DOUBLE AS held_energy_mwh
FROM split
