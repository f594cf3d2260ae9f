-- uses: silver_plant_readings, gold_dim_plants
SELECT reading_id, plant_id, plant_key, contract_id, client_name,
    reading_timestamp, reading_date, reading_year, reading_month, reading_hour, mw_output, energy_mwh,
    (installed_capacity_mw::DECIMAL(24, 4) * 3)::DOUBLE AS theoretical_mwh,
    (contracted_capacity_mw::DECIMAL(24, 4) * 3)::DOUBLE AS contracted_mwh,
    load_factor_pct, load_profile, heat_rate_btu_kwh, fuel_consumed_mscf, frequency_hz, voltage_kv, status,
    is_available,
    round(energy_mwh::DECIMAL(24, 4) * tariff_usd_per_mwh::DECIMAL(14, 4), 2)::DOUBLE AS billed_revenue_estimate_usd
FROM silver_plant_readings LEFT JOIN gold_dim_plants USING (plant_id)
