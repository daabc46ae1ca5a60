-- uses: readings
SELECT source_id, report_date, first(slot_time ORDER BY intensity, slot_time) AS window_start,
    min(intensity) AS window_intensity,
    day_intensity, count(*)::INT AS n_windows
FROM (
    SELECT source_id, report_date, slot_time, sum(emissions) OVER ahead / sum(demand_actual) OVER ahead AS intensity,
        sum(emissions) OVER whole_day / sum(demand_actual) OVER whole_day AS day_intensity
    FROM readings WHERE demand_actual > 0 AND emissions IS NOT NULL
    WINDOW whole_day AS (PARTITION BY source_id, report_date),
        ahead AS (PARTITION BY source_id, report_date ORDER BY slot_time RANGE BETWEEN CURRENT ROW
            AND INTERVAL 175 MINUTE FOLLOWING)
    QUALIFY count(*) OVER ahead = 36
)
GROUP BY ALL
