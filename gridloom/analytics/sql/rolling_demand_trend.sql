-- uses: readings
WITH daily AS (
    SELECT source_id, report_date, month_start, count(*) AS n, sum(demand_actual) AS total
    FROM readings WHERE demand_actual IS NOT NULL GROUP BY ALL
)
SELECT d.source_id, d.report_date, d.total / d.n AS mean_mw,
    sum(e.total) FILTER (d.report_date - e.report_date < 7) / sum(e.n) FILTER (d.report_date - e.report_date < 7) AS week_mean_mw,
    (count(*) FILTER (d.report_date - e.report_date < 7))::INT AS n_week_days,
    mean_mw / nullif(max(e.total / e.n) FILTER (d.report_date - e.report_date = 7), 0) AS week_ratio,
    sum(e.total) FILTER (e.month_start = d.month_start) / 12 AS month_to_date_mwh
FROM daily d JOIN daily e ON e.source_id = d.source_id AND e.report_date <= d.report_date
GROUP BY d.source_id, d.report_date, d.total, d.n
