-- Every file's quality status.
-- uses: file_layout, report_cells, report_slots
SELECT *,
    CASE WHEN ends_complete AND NOT has_missing THEN 'OK'
        WHEN ends_complete THEN 'MISSING DATA'
        WHEN NOT has_missing THEN 'INCOMPLETE TIMESERIES'
        ELSE 'INCOMPLETE TIMESERIES & MISSING DATA' END AS status
FROM (
    SELECT *,
        file_id IN (SELECT file_id FROM report_cells WHERE cell_value IS NULL
            UNION SELECT file_id FROM report_lines WHERE line_no > 0 AND fields[1] = '') AS has_missing,
        EXISTS (FROM report_slots s WHERE s.file_id = f.file_id AND slot = n_slots - 1
            AND time_label = '23:55') AS ends_complete
    FROM file_layout f
)
