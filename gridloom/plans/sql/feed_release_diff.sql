-- uses: entries, releases
WITH pairs AS (SELECT source_id, fetched_at AS earlier, next_fetched_at AS later, horizon FROM releases
    WHERE later IS NOT NULL),
sides AS (SELECT p.*, e.* EXCLUDE (source_id) FROM pairs p JOIN entries e USING (source_id)
    WHERE report_date <= horizon)
SELECT source_id, later AS fetched_at, earlier AS previous_fetched_at, report_date AS feed_date, hour_no, interval_no,
    CASE WHEN o.horizon IS NULL THEN 'added' WHEN n.horizon IS NULL THEN 'removed' ELSE 'revised' END AS change_type,
    o.wind AS old_wind, o.solar AS old_solar, n.wind AS new_wind, n.solar AS new_solar
FROM (FROM sides WHERE fetched_at = earlier) o
FULL JOIN (FROM sides WHERE fetched_at = later) n USING (source_id, earlier, later, report_date, hour_no, interval_no)
WHERE change_type != 'revised' OR o.wind IS DISTINCT FROM n.wind OR o.solar IS DISTINCT FROM n.solar
