-- Every stored row, with NaN curtailment as null.
SELECT *,
    wind_curtail_mw IS NULL OR solar_curtail_mw IS NULL AS pending,
    hour_no BETWEEN 0 AND 23 AND interval_no BETWEEN 1 AND 12 AS valid_key,
    CASE WHEN valid_key THEN report_date + to_minutes(60 * hour_no + 5 * (interval_no - 1)) END AS slot_time,
    date_trunc('month', report_date)::DATE AS month_start
FROM (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(wind_curtail_mw) THEN wind_curtail_mw END AS wind_curtail_mw,
        CASE WHEN NOT isnan(solar_curtail_mw) THEN solar_curtail_mw END AS solar_curtail_mw)
    FROM grid_history
)
