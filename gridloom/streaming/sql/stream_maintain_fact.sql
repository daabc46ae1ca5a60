-- uses: stored_rows, releases, entries, fact_by_position, file_layout, source_cursors
WITH added_days AS (
    SELECT source_id, report_date, max(landed_at) AS built_at
    FROM file_layout JOIN source_cursors USING (source_id) ANTI JOIN stored_rows USING (source_id, report_date)
    WHERE chosen AND report_date > cursor_date AND report_date < DATE '2024-03-14'
    GROUP BY source_id, report_date
), added_releases AS (
    SELECT source_id, report_date, built_at, CASE
        WHEN arg_max_null(horizon, fetched_at) FILTER (fetched_at <= built_at) >= report_date
        THEN max(fetched_at) FILTER (fetched_at <= built_at)
        ELSE min(fetched_at) FILTER (fetched_at > built_at AND horizon >= report_date) END AS fetched_at
    FROM added_days LEFT JOIN releases USING (source_id)
    GROUP BY source_id, report_date, built_at
), unfilled AS (
    SELECT source_id, report_date, hour_no, interval_no, demand_actual, wind_curtail_mw, solar_curtail_mw,
        (SELECT min(fetched_at) FROM releases r WHERE pending AND r.source_id = s.source_id
            AND horizon >= report_date) AS fetched_at
    FROM stored_rows s
    UNION ALL BY NAME
    SELECT source_id, report_date, hour_no, interval_no, demand_actual, fetched_at, built_at
    FROM fact_by_position JOIN added_releases USING (source_id, report_date)
)
SELECT source_id, report_date, max(built_at) AS built_at, max(fetched_at) AS filled_at, count(*) AS n_rows,
    count(*) FILTER (fetched_at IS NULL AND wind_curtail_mw + solar_curtail_mw IS NULL) AS n_pending,
    sum(demand_actual)::BIGINT AS demand_sum,
    sum(CASE WHEN fetched_at IS NULL THEN wind_curtail_mw ELSE coalesce(wind, 0) END) AS wind_sum,
    sum(CASE WHEN fetched_at IS NULL THEN solar_curtail_mw ELSE coalesce(solar, 0) END) AS solar_sum
FROM unfilled LEFT JOIN entries USING (source_id, fetched_at, report_date, hour_no, interval_no)
GROUP BY source_id, report_date
