SELECT *,
    md5(concat(
        plant_name, '||', location, '||', region, '||',
        -- Below a thousandth and from ten million on, a number is hashed in scientific notation.
        if(abs(nullif(installed_capacity_mw, 0)) < 0.001 OR abs(installed_capacity_mw) >= 1e7,
           regexp_replace(printf('%.14E', installed_capacity_mw), '(\.\d+?)0*E\+?(-?)0?', '\1E\2'),
           installed_capacity_mw::VARCHAR), '||',
        if(abs(nullif(available_capacity_mw, 0)) < 0.001 OR abs(available_capacity_mw) >= 1e7,
           regexp_replace(printf('%.14E', available_capacity_mw), '(\.\d+?)0*E\+?(-?)0?', '\1E\2'),
           available_capacity_mw::VARCHAR), '||',
        fuel_type, '||', client_id, '||', client_name, '||', last_upgrade_date
    )) AS _row_hash
FROM (
    SELECT * REPLACE (
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(plant_name, ' '), ' ')], ' ')
            AS plant_name,
        if(coalesce(trim(region, ' '), '') = '', 'Ghana', region) AS region,
        if(available_capacity_mw > installed_capacity_mw, installed_capacity_mw, available_capacity_mw)
            AS available_capacity_mw
    )
    FROM erp_plant_master
    WHERE plant_id IS NOT NULL
)
