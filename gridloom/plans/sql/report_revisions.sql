-- uses: file_layout, report_cells
WITH pairs AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY source_id, report_date, kind ORDER BY landed_at,
        file_id) AS previous_file_id,
        source_id, report_date, kind
    FROM file_layout WHERE usable QUALIFY previous_file_id IS NOT NULL
),
cells AS (SELECT file_id AS id, series_pos, hour_no, interval_no, cell_value::BIGINT AS v FROM report_cells
    WHERE first_of_time)
SELECT pairs.*, count(*) FILTER (was != becomes) AS n_changed, count(becomes) FILTER (was IS NULL) AS n_gained,
    count(was) FILTER (becomes IS NULL) AS n_lost, max(abs(becomes - was)) FILTER (was != becomes) AS max_change
FROM pairs
LEFT JOIN (
    FROM (SELECT file_id, series_pos, hour_no, interval_no, v AS was FROM pairs JOIN cells ON id = previous_file_id)
    FULL JOIN (SELECT file_id, series_pos, hour_no, interval_no, v AS becomes FROM pairs JOIN cells ON id = file_id)
    USING (file_id, series_pos, hour_no, interval_no)
) USING (file_id)
GROUP BY ALL
