-- The first 288 time labels of every file.
-- uses: report_lines
SELECT *,
    regexp_full_match(time_label, '([01]?\d|2[0-3]):[0-5][05]') AS valid_label,
    CASE WHEN valid_label THEN split_part(time_label, ':', 1)::INT END AS hour_no,
    CASE WHEN valid_label THEN split_part(time_label, ':', 2)::INT // 5 + 1 END AS interval_no
FROM (
    SELECT file_id, (generate_subscripts(fields, 1) - 2)::INT AS slot, unnest(fields) AS time_label
    FROM report_lines WHERE line_no = 0
)
WHERE slot BETWEEN 0 AND 287
