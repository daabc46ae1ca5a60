-- Every stored row after a backfill from the current release.
-- uses: stored_rows, current_releases, entries
SELECT * REPLACE (
    CASE WHEN backfilled THEN coalesce(wind, 0) ELSE wind_curtail_mw END AS wind_curtail_mw,
    CASE WHEN backfilled THEN coalesce(solar, 0) ELSE solar_curtail_mw END AS solar_curtail_mw)
FROM (
    SELECT *, coalesce(pending AND report_date <= horizon, false) AS backfilled
    FROM stored_rows
    LEFT JOIN current_releases USING (source_id)
    LEFT JOIN entries USING (source_id, fetched_at, report_date, hour_no, interval_no)
)
