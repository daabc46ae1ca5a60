-- One row per file, series and slot.
-- uses: report_lines, report_slots, file_layout, report_kinds
SELECT file_id, source_id, report_date, kind, usable, chosen, (line_no - 1)::INT AS series_pos, slot, series_label,
    measures[line_no] AS measure, time_label, hour_no, interval_no,
    valid_label AND slot = min(slot) OVER (PARTITION BY file_id, hour_no, interval_no) AS first_of_time,
    CASE WHEN regexp_full_match(cell, ' *-?\d+(\.0+)? *') THEN try_cast(trim(cell)::DOUBLE AS INT) END AS cell_value
FROM (SELECT file_id, line_no, fields[1] AS series_label FROM report_lines WHERE line_no > 0)
JOIN report_slots USING (file_id)
JOIN file_layout USING (file_id)
LEFT JOIN report_kinds USING (kind)
LEFT JOIN (
    SELECT file_id, line_no, (generate_subscripts(fields, 1) - 2)::INT AS slot, unnest(fields) AS cell FROM report_lines
) USING (file_id, line_no, slot)
