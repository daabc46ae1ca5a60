-- uses: entries, releases
SELECT source_id, report_date AS feed_date, hour_no, interval_no, min(fetched_at) AS valid_from,
    arg_max_null(next_fetched_at, release_no) AS valid_to, wind AS wind_curtail_mw, solar AS solar_curtail_mw,
    count(*)::INT AS n_releases
FROM (
    SELECT *, count(*) FILTER (starts)
        OVER (PARTITION BY source_id, report_date, hour_no, interval_no ORDER BY release_no) AS run
    FROM (
        SELECT *, lag(release_no) OVER slot IS DISTINCT FROM release_no - 1
            OR lag(wind) OVER slot IS DISTINCT FROM wind OR lag(solar) OVER slot IS DISTINCT FROM solar AS starts
        FROM entries JOIN releases USING (source_id, fetched_at)
        WINDOW slot AS (PARTITION BY source_id, report_date, hour_no, interval_no ORDER BY release_no)
    )
)
GROUP BY source_id, report_date, hour_no, interval_no, wind, solar, run
