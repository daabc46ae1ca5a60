-- uses: stored_rows
SELECT source_id, report_date, count(*) AS n_before,
    count(*) FILTER (NOT valid_key) AS n_invalid,
    count(*) FILTER (valid_key AND copy_no > 1 AND measures IS NOT DISTINCT FROM kept) AS n_identical,
    count(*) FILTER (valid_key AND measures IS DISTINCT FROM kept) AS n_conflicting,
    count(*) FILTER (valid_key AND copy_no = 1) AS n_after,
    (sum(demand_actual) FILTER (valid_key AND copy_no = 1))::BIGINT AS demand_sum
FROM (
    SELECT *, row_number() OVER slot AS copy_no, first_value(measures) OVER slot AS kept
    FROM (SELECT *, list_value(*COLUMNS('^demand_|_mw$|_co2$')) AS measures FROM stored_rows)
    WINDOW slot AS (PARTITION BY source_id, report_date, hour_no, interval_no ORDER BY row_id)
)
GROUP BY ALL
