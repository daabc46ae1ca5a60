-- uses: file_grades
SELECT operator_id, date_trunc('hour', landed_at) AS window_start, status, count(*) AS n_files,
    min(report_date) AS oldest_date
FROM file_grades JOIN ingest_state USING (source_id) GROUP BY ALL
