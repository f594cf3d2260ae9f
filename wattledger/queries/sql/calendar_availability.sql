-- uses: plant_slots
SELECT plant_id, strftime(slot, '%Y-%m') AS reading_ym, (24 * day(last_day(min(slot))))::INTEGER AS period_hours,
    (3 * count(*) FILTER (NOT is_offline))::INTEGER AS available_hours,
    (3 * count(*) FILTER (is_offline))::INTEGER AS offline_hours,
    period_hours - available_hours - offline_hours AS missing_hours,
    100 * available_hours / period_hours AS availability_pct
FROM plant_slots
GROUP BY 1, 2
