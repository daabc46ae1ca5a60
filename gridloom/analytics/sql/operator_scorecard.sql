-- uses: file_grades, readings
SELECT operator_id, operator_name, coalesce(sources, 0) AS n_sources, coalesce(files, 0) AS n_files, ok_share,
    median_delay_s,
    coalesce(stored_days, 0) AS n_stored_days, slots / (288 * stored_days) AS coverage, pending_share
FROM grid_operators
LEFT JOIN (SELECT operator_id, count(*) AS sources FROM ingest_state GROUP BY ALL) USING (operator_id)
LEFT JOIN (
    SELECT operator_id, count(*) AS files, avg((status = 'OK')::INT) AS ok_share,
        median(date_diff('microsecond', (report_date + 1)::TIMESTAMP, landed_at) / 1e6) AS median_delay_s
    FROM file_grades JOIN ingest_state USING (source_id) GROUP BY ALL
) USING (operator_id)
LEFT JOIN (
    SELECT s.operator_id, count(DISTINCT (source_id, report_date)) AS stored_days, count(*) AS slots,
        avg(pending::INT) AS pending_share
    FROM readings JOIN ingest_state s USING (source_id) GROUP BY ALL
) USING (operator_id)
