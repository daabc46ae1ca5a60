-- uses: readings
SELECT source_id, report_date,
    max(demand_actual) AS peak_mw,
    first(slot_time ORDER BY demand_actual DESC, slot_time) FILTER (demand_actual IS NOT NULL) AS peak_time,
    max(demand_net) AS net_peak_mw,
    first(slot_time ORDER BY demand_net DESC, slot_time) FILTER (demand_net IS NOT NULL) AS net_peak_time,
    min(demand_net) AS net_low_mw,
    first(slot_time ORDER BY demand_net, slot_time) FILTER (demand_net IS NOT NULL) AS net_low_time,
    date_diff('minute', peak_time, net_peak_time)::INT AS peak_shift_minutes,
    CASE WHEN peak_mw > 0 THEN avg(demand_actual) / peak_mw END AS load_factor
FROM readings GROUP BY source_id, report_date
