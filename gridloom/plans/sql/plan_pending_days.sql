-- uses: source_cursors, file_layout, daylight_saving
SELECT source_id, report_date, epoch_ms(report_date::TIMESTAMP) AS day_key_ms,
    CASE WHEN report_date BETWEEN spring AND autumn THEN 7 ELSE 8 END AS utc_offset_hours,
    (SELECT count(*) FROM file_layout f WHERE chosen AND f.source_id = d.source_id
        AND f.report_date = d.report_date)::INT AS n_kinds
FROM (
    SELECT source_id, cursor_date + unnest(generate_series(1, DATE '2024-03-13' - cursor_date))::INT AS report_date
    FROM source_cursors
) d
JOIN daylight_saving ON year_no = year(report_date)
