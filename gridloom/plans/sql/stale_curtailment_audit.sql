-- uses: readings, current_releases, entries
SELECT source_id, report_date, count(*) AS n_compared,
    count(*) FILTER (abs(wind_curtail_mw - coalesce(wind, 0)) > 0.001
        OR abs(solar_curtail_mw - coalesce(solar, 0)) > 0.001) AS n_stale,
    sum(wind_curtail_mw + solar_curtail_mw) / 12 AS stored_mwh,
    sum(coalesce(wind, 0) + coalesce(solar, 0)) / 12 AS published_mwh
FROM readings
JOIN current_releases USING (source_id)
LEFT JOIN entries USING (source_id, fetched_at, report_date, hour_no, interval_no)
WHERE NOT pending AND report_date <= horizon
GROUP BY ALL HAVING n_stale > 0
