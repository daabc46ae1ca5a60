-- uses: releases
SELECT d.source_id, report_date, count(fetched_at) AS n_releases, min(fetched_at) AS first_published,
    (first_published::DATE - report_date)::INT AS lag_days,
    CASE WHEN n_releases = 0 THEN (DATE '2024-03-14' - report_date)::INT END AS waiting_days
FROM (SELECT DISTINCT source_id, report_date FROM grid_history) d
LEFT JOIN releases r ON r.source_id = d.source_id AND horizon >= report_date
GROUP BY d.source_id, report_date
