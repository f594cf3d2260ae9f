SELECT *,
    round((contract_end_date - contract_start_date) / 365.25, 1)::DOUBLE AS contract_duration_years,
    round(contracted_capacity_mw::DECIMAL(24, 4) * 7884 * tariff_usd_per_mwh::DECIMAL(14, 4), 2)::DOUBLE
        AS annual_contracted_revenue_usd,
    md5(concat(
        -- Below a thousandth and from ten million on, a number is hashed in scientific notation.
        if(abs(nullif(tariff_usd_per_mwh, 0)) < 0.001 OR abs(tariff_usd_per_mwh) >= 1e7,
           regexp_replace(printf('%.14E', tariff_usd_per_mwh), '(\.\d+?)0*E\+?(-?)0?', '\1E\2'),
           tariff_usd_per_mwh::VARCHAR), '||',
        if(abs(nullif(contracted_capacity_mw, 0)) < 0.001 OR abs(contracted_capacity_mw) >= 1e7,
           regexp_replace(printf('%.14E', contracted_capacity_mw), '(\.\d+?)0*E\+?(-?)0?', '\1E\2'),
           contracted_capacity_mw::VARCHAR), '||',
        contract_end_date, '||', billing_cycle, '||', currency
    )) AS _row_hash
FROM (
    SELECT * REPLACE (
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(client_name, ' '), ' ')], ' ')
            AS client_name,
        array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(billing_cycle, ' '), ' ')], ' ')
            AS billing_cycle,
        upper(trim(contract_type, ' ')) AS contract_type
    )
    FROM erp_contracts
    WHERE contract_id IS NOT NULL AND tariff_usd_per_mwh >= 0
)
