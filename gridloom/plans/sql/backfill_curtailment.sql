-- uses: backfilled_rows
SELECT row_id, source_id, report_date, hour_no, interval_no, demand_actual, wind_curtail_mw, solar_curtail_mw,
    backfilled
FROM backfilled_rows
