-- uses: readings
SELECT source_id, report_date, coalesce(-sum(battery_mw) FILTER (battery_mw < 0), 0) / 12 AS charged_mwh,
    coalesce(sum(battery_mw) FILTER (battery_mw > 0), 0) / 12 AS discharged_mwh,
    (count(*) FILTER (sign(battery_mw) != previous_sign))::INT AS n_reversals,
    (greatest(max(running), 0) - least(min(running), 0)) / 12 AS depth_mwh
FROM (
    SELECT *, sum(battery_mw) OVER (PARTITION BY source_id, report_date ORDER BY slot_time) AS running,
        lag(sign(battery_mw)) OVER (PARTITION BY source_id, report_date,
            battery_mw = 0 ORDER BY slot_time) AS previous_sign
    FROM readings WHERE battery_mw IS NOT NULL
)
GROUP BY source_id, report_date
