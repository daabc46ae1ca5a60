-- uses: file_grades
SELECT file_id, source_id, report_date, n_slots, n_series, has_missing, ends_complete, status FROM file_grades
