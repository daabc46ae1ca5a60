-- Each release's first valid line per slot.
-- uses: typed_feed
SELECT source_id, fetched_at, feed_date AS report_date, hour_no, interval_no, wind, solar
FROM typed_feed WHERE valid
QUALIFY row_number() OVER (PARTITION BY source_id, fetched_at, feed_date, hour_no, interval_no ORDER BY line_id) = 1
