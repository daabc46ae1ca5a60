-- uses: typed_feed, releases
SELECT source_id, fetched_at, count(*) AS n_lines, count(*) FILTER (valid) AS n_valid,
    count(DISTINCT slot) FILTER (valid) AS n_entries, min(feed_date) FILTER (valid) AS min_date,
    max(feed_date) FILTER (valid) AS max_date, horizon, count(*) FILTER (valid AND slot < previous) AS n_out_of_order,
    next_fetched_at IS NULL AS is_current
FROM (
    SELECT *, (feed_date, hour_no, interval_no) AS slot,
        lag((feed_date, hour_no, interval_no))
            OVER (PARTITION BY source_id, fetched_at, valid ORDER BY line_id) AS previous
    FROM typed_feed
)
JOIN releases USING (source_id, fetched_at)
GROUP BY ALL
