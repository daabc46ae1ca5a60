-- uses: readings
WITH holes AS (
    SELECT source_id, slot_time AS known_time, demand_actual::DOUBLE AS left_mw, lead(demand_actual)
        OVER in_time AS right_mw,
        date_diff('minute', slot_time, lead(slot_time) OVER in_time) // 5 AS steps
    FROM readings WHERE demand_actual IS NOT NULL
    WINDOW in_time AS (PARTITION BY source_id ORDER BY slot_time)
    QUALIFY steps BETWEEN 2 AND 13
),
filled AS (
    SELECT source_id, known_time + to_minutes(5 * step) AS slot_time,
        left_mw + (right_mw - left_mw) * step / steps AS demand_filled,
        (steps - 1)::INT AS gap_slots
    FROM (SELECT *, unnest(range(1, steps)) AS step FROM holes)
)
SELECT filled.*, row_id IS NOT NULL AS had_row FROM filled LEFT JOIN readings USING (source_id, slot_time)
