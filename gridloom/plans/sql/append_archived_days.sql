-- uses: archive_rows, stored_rows
WITH archived AS (
    FROM archive_rows WHERE hour_no BETWEEN 0 AND 23 AND interval_no BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY source_id, report_date, hour_no, interval_no ORDER BY archive_id,
        line_no) = 1
)
SELECT source_id, report_date, 'store' AS origin, count(*) AS n_rows, count(*) FILTER (pending) AS n_pending,
    sum(demand_actual)::BIGINT AS demand_sum,
    (SELECT count(*) FROM archived a WHERE a.source_id = s.source_id AND a.report_date = s.report_date) AS n_ignored
FROM stored_rows s GROUP BY source_id, report_date
UNION ALL
SELECT source_id, report_date, 'archive', count(*), count(*) - count(wind_curtail_mw + solar_curtail_mw),
    sum(demand_actual)::BIGINT, 0
FROM archived ANTI JOIN grid_history USING (source_id, report_date) GROUP BY source_id, report_date
