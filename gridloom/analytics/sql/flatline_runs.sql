-- uses: readings
SELECT source_id, measure, min(slot_time) AS run_start, max(slot_time) AS run_end, count(*) AS n_slots, stuck_value
FROM (
    SELECT *, slot_time - to_minutes(5 * row_number()
        OVER (PARTITION BY source_id, measure, stuck_value ORDER BY slot_time)) AS run
    FROM readings UNPIVOT (stuck_value FOR measure IN (demand_actual, demand_net, wind_mw))
    WHERE stuck_value != 0
)
GROUP BY source_id, measure, stuck_value, run HAVING n_slots >= 12
