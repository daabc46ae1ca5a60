-- Each cursor moved to the first day, from the cursor on, whose next day is not stored.
-- uses: source_cursors
SELECT source_id, cursor_date, horizon_text, min(day) AS new_cursor
FROM source_cursors
LEFT JOIN (
    (SELECT source_id, cursor_date AS day FROM source_cursors
        UNION SELECT source_id, report_date FROM grid_history JOIN source_cursors USING (source_id)
        WHERE report_date > cursor_date)
    EXCEPT SELECT source_id, report_date - 1 FROM grid_history
) USING (source_id)
GROUP BY ALL
