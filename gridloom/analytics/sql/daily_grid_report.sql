-- uses: fact_by_position, file_grades
SELECT source_id, report_date, count(*)::INT AS n_slots, sum(demand_actual) / 12 AS demand_mwh,
    sum(renewable_mw) / 12 AS renewable_mwh,
    sum(list_sum([imports_co2, natgas_co2, biogas_co2, biomass_co2, geothermal_co2, coal_co2])) / 12 AS co2_tonnes,
    sum(wind_curtail_mw + solar_curtail_mw) / 12 AS curtailed_mwh, max(demand_actual) AS peak_mw,
    first(slot ORDER BY demand_actual DESC, slot) FILTER (demand_actual IS NOT NULL) AS peak_slot, n_flawed_files
FROM fact_by_position
JOIN (
    SELECT source_id, report_date, (count(*) FILTER (status != 'OK'))::INT AS n_flawed_files FROM file_grades
    WHERE chosen GROUP BY ALL
) USING (source_id, report_date)
GROUP BY ALL
