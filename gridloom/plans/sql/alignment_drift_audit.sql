-- uses: file_layout, report_slots
WITH complete AS (FROM file_layout WHERE chosen QUALIFY count(*) OVER (PARTITION BY source_id, report_date) = 5),
times AS (SELECT file_id, slot, hour_no * 12 + interval_no AS time_no FROM report_slots)
SELECT d.source_id, d.report_date, o.kind, count(os.slot)::INT AS n_compared,
    (count(os.slot) FILTER (os.time_no IS DISTINCT FROM ds.time_no))::INT AS n_shifted,
    min(os.slot) FILTER (os.time_no IS DISTINCT FROM ds.time_no) AS first_shifted_slot,
    o.n_slots - d.n_slots AS slot_surplus
FROM complete d
JOIN complete o ON o.source_id = d.source_id AND o.report_date = d.report_date AND o.kind != 'demand'
LEFT JOIN times ds ON ds.file_id = d.file_id AND ds.time_no IS NOT NULL
LEFT JOIN times os ON os.file_id = o.file_id AND os.slot = ds.slot
WHERE d.kind = 'demand'
GROUP BY ALL
