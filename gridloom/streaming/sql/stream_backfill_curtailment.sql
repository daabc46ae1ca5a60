-- uses: stored_rows, releases, entries
SELECT row_id, source_id, report_date, hour_no, interval_no,
    CASE WHEN fetched_at IS NULL THEN wind_curtail_mw ELSE coalesce(wind, 0) END AS wind_curtail_mw,
    CASE WHEN fetched_at IS NULL THEN solar_curtail_mw ELSE coalesce(solar, 0) END AS solar_curtail_mw,
    fetched_at AS filled_at
FROM (
    SELECT *, (SELECT min(fetched_at) FROM releases r WHERE r.source_id = s.source_id
        AND horizon >= report_date) AS fetched_at
    FROM stored_rows s WHERE pending
)
LEFT JOIN entries USING (source_id, fetched_at, report_date, hour_no, interval_no)
