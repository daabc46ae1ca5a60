-- uses: file_layout, report_lines
WITH labels AS (
    SELECT file_id, (line_no - 1)::INT AS series_pos, fields[1] AS label,
        translate(trim(fields[1], ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM report_lines WHERE line_no > 0
),
pairs AS (
    SELECT *, lag(file_id) OVER by_date AS previous_id, lag(report_date) OVER by_date AS previous_date
    FROM file_layout WHERE chosen WINDOW by_date AS (PARTITION BY source_id, kind ORDER BY report_date)
)
SELECT source_id, report_date, kind, n.series_pos, previous_date, o.label AS old_label, n.label AS new_label,
    EXISTS (FROM labels e WHERE e.file_id = previous_id AND e.folded = n.folded) AS moved
FROM pairs
JOIN labels n USING (file_id)
JOIN labels o ON o.file_id = previous_id AND o.series_pos = n.series_pos AND o.folded != n.folded
