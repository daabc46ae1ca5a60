-- uses: stored_rows, current_releases, entries
SELECT source_id, count(*) AS n_pending, count(DISTINCT report_date) AS n_days, min(report_date) AS first_date,
    first(hour_no ORDER BY report_date, hour_no) AS first_hour,
    first(interval_no ORDER BY report_date, hour_no, interval_no) AS first_interval,
    max(report_date) AS last_date, horizon,
    count(*) FILTER (report_date <= horizon) AS n_fillable, count(listed) FILTER (report_date <= horizon) AS n_listed
FROM stored_rows
LEFT JOIN current_releases USING (source_id)
LEFT JOIN (SELECT *, true AS listed FROM entries) USING (source_id, fetched_at, report_date, hour_no, interval_no)
WHERE pending GROUP BY ALL
