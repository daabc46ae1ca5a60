-- uses: readings
SELECT source_id, previous + INTERVAL 5 MINUTE AS gap_start, slot_time - INTERVAL 5 MINUTE AS gap_end,
    date_diff('minute', previous, slot_time) // 5 - 1 AS n_slots,
    greatest(report_date - previous::DATE - 1, 0)::INT AS n_whole_days
FROM (SELECT *, lag(slot_time) OVER (PARTITION BY source_id ORDER BY slot_time) AS previous FROM readings)
WHERE n_slots > 0
