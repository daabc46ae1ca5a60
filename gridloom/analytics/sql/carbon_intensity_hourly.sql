-- uses: readings
SELECT operator_id, report_date, hour_no, count(*) AS n_readings, sum(emissions) / 12 AS co2_tonnes,
    sum(imports_co2) / 12 AS import_tonnes, sum(demand_actual) / 12 AS demand_mwh,
    sum(emissions) / sum(demand_actual) AS tonnes_per_mwh
FROM readings WHERE demand_actual > 0 AND emissions IS NOT NULL GROUP BY ALL
