-- uses: readings
SELECT * EXCLUDE (sorted),
    sorted[(n_readings + 9) // 10] AS net_p10, sorted[(n_readings + 1) // 2] AS net_p50,
    sorted[(9 * n_readings + 9) // 10] AS net_p90
FROM (
    SELECT operator_id, month_start, CASE WHEN dayofweek(report_date) IN (0, 6)
        THEN 'weekend' ELSE 'weekday' END AS day_type, hour_no,
        count(*) AS n_readings, avg(demand_actual) AS mean_demand_mw, avg(demand_net) AS mean_net_mw,
        list_sort(list(demand_net)) AS sorted
    FROM readings WHERE demand_actual IS NOT NULL AND demand_net IS NOT NULL GROUP BY ALL
)
