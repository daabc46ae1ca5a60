-- uses: typed_feed
WITH times AS (
    SELECT source_id, feed_date + to_minutes(60 * hour_no + 5 * (interval_no - 1)) AS slot_time, min(fetched_at) AS seen
    FROM typed_feed WHERE valid AND hour_no < 24 AND (wind > 0 OR solar > 0) GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(slot_time > lag(slot_time)
        OVER (PARTITION BY source_id ORDER BY slot_time) + INTERVAL 30 MINUTE, true) AS starts
    FROM times
)
SELECT source_id, min(slot_time) AS session_start, max(slot_time) AS session_end, count(*) AS n_slots,
    min(seen) AS first_seen
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source_id ORDER BY slot_time) AS session_no FROM marked)
GROUP BY source_id, session_no
