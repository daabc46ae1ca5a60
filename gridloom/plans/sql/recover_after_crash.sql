-- uses: advanced_cursors, stored_rows, current_releases
SELECT source_id, cursor_date AS saved_cursor, new_cursor AS repaired_cursor,
    CASE WHEN regexp_full_match(horizon_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_cast(horizon_text[:10] AS DATE) END AS saved_horizon,
    horizon AS repaired_horizon,
    (SELECT count(*) FROM stored_rows r WHERE r.source_id = c.source_id AND pending
        AND report_date <= horizon) AS n_overdue,
    (SELECT count(*) - count(DISTINCT (report_date, hour_no, interval_no)) FROM stored_rows r
        WHERE r.source_id = c.source_id) AS n_repeated
FROM advanced_cursors c LEFT JOIN current_releases USING (source_id)
