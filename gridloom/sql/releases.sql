-- Every release, its horizon and its neighbours.
-- uses: typed_feed
SELECT source_id, fetched_at, arg_max(feed_date, line_id) FILTER (valid) AS horizon,
    row_number() OVER in_order AS release_no, lead(fetched_at) OVER in_order AS next_fetched_at
FROM typed_feed
GROUP BY source_id, fetched_at
WINDOW in_order AS (PARTITION BY source_id ORDER BY fetched_at)
