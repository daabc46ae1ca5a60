-- Every file's kind and size, and whether it is usable and chosen.
-- uses: report_lines, report_slots, report_kinds
SELECT *, usable AND row_number() OVER (
    PARTITION BY source_id, report_date, kind, usable ORDER BY landed_at DESC, file_id DESC) = 1 AS chosen
FROM (
    SELECT f.*, coalesce(n_slots > 0 AND n_series = len(measures), false) AS usable
    FROM (
        SELECT *,
            (SELECT arg_min(kind, priority) FROM report_kinds WHERE contains(plain, word)
                AND plain LIKE '%.csv') AS kind,
            (SELECT count(*) FROM report_slots s WHERE s.file_id = d.file_id)::INT AS n_slots,
            (SELECT count(*) FROM report_lines l WHERE l.file_id = d.file_id AND line_no > 0)::INT AS n_series
        FROM (SELECT DISTINCT * EXCLUDE (csv_text), regexp_replace(lower(file_name), '[-_ ]', '', 'g') AS plain
            FROM report_files) d
    ) f
    LEFT JOIN report_kinds USING (kind)
)
