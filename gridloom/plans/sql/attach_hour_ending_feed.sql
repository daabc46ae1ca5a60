-- uses: readings, current_releases, entries
WITH current_entries AS (FROM entries JOIN current_releases USING (source_id, fetched_at)),
bases AS (SELECT source_id, horizon, (bool_or(hour_no = 24) AND NOT bool_or(hour_no = 0))::INT AS base
    FROM current_entries GROUP BY ALL)
SELECT r.source_id, r.report_date, r.hour_no, r.interval_no, coalesce(base, 0) AS hour_base,
    CASE WHEN r.report_date <= b.horizon THEN coalesce(wind, 0) END AS wind_curtail_mw,
    CASE WHEN r.report_date <= b.horizon THEN coalesce(solar, 0) END AS solar_curtail_mw
FROM readings r
LEFT JOIN bases b USING (source_id)
LEFT JOIN current_entries e
    ON e.source_id = r.source_id AND e.report_date = r.report_date AND e.hour_no = r.hour_no + base
        AND e.interval_no = r.interval_no
