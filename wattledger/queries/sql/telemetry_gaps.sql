-- uses: plant_slots
SELECT plant_id, slot + INTERVAL 3 HOUR AS gap_start, lead(slot) OVER (PARTITION BY plant_id ORDER BY slot) AS gap_end,
    date_diff('hour', gap_start, gap_end) // 3 AS missing_slots
FROM plant_slots
QUALIFY gap_end > gap_start
