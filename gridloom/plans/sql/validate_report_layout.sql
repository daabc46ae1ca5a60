-- uses: file_layout, report_slots
SELECT file_id, source_id, report_date, kind,
    CASE WHEN kind IS NULL THEN 'unknown_kind' WHEN n_slots = 0 THEN 'no_slots' WHEN NOT usable
        THEN 'wrong_series_count'
        WHEN chosen THEN 'chosen' ELSE 'superseded' END AS verdict,
    n_series,
    (count(slot) - count(hour_no))::INT AS n_bad_labels,
    count(DISTINCT hour_no * 12 + interval_no)::INT AS n_times,
    (count(hour_no) - count(DISTINCT hour_no * 12 + interval_no))::INT AS n_repeated_labels
FROM file_layout LEFT JOIN report_slots USING (file_id)
GROUP BY ALL
