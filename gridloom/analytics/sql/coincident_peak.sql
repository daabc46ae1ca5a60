-- uses: readings
WITH known AS (FROM readings WHERE demand_actual IS NOT NULL),
peaks AS (
    SELECT operator_id, month_start, slot_time AS peak_time, sum(demand_actual)::BIGINT AS system_peak_mw
    FROM known GROUP BY operator_id, month_start, slot_time
    QUALIFY row_number() OVER (PARTITION BY operator_id, month_start ORDER BY system_peak_mw DESC, slot_time) = 1
)
SELECT operator_id, month_start, source_id, peak_time, system_peak_mw, max(demand_actual) AS own_peak_mw,
    max(demand_actual) FILTER (slot_time = peak_time) AS coincident_mw,
    CASE WHEN system_peak_mw > 0 THEN coincident_mw / system_peak_mw END AS peak_share
FROM known JOIN peaks USING (operator_id, month_start)
GROUP BY operator_id, month_start, source_id, peak_time, system_peak_mw
