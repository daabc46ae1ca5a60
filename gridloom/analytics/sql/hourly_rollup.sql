-- uses: readings
SELECT source_id, report_date, hour_no, count(*)::INT AS n_readings, (count(*) FILTER (pending))::INT AS n_pending,
    avg(COLUMNS('^(demand_.*|.*_mw|.*_co2)$')) AS "\1"
FROM readings GROUP BY source_id, report_date, hour_no
