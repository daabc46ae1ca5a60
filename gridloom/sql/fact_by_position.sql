-- The fact rows of complete days, with reports lined up by position.
-- uses: report_cells, current_releases, entries
SELECT source_id, report_date, slot, month(report_date)::INT AS month_no, day(report_date)::INT AS day_no,
    dayofweek(report_date)::INT AS weekday_no, hour_no, interval_no, time_label,
    demand_dayaf, demand_houraf, demand_actual, demand_net,
    CASE WHEN report_date <= horizon THEN coalesce(wind, 0) END AS wind_curtail_mw,
    CASE WHEN report_date <= horizon THEN coalesce(solar, 0) END AS solar_curtail_mw, solar_mw, wind_mw,
    geothermal_mw, biomass_mw, biogas_mw, sm_hydro_mw, battery_mw, renewable_mw, natgas_mw, lg_hydro_mw, imports_mw,
    nuclear_mw, coal_mw, other_mw, imports_co2, natgas_co2, biogas_co2, biomass_co2, geothermal_co2, coal_co2
FROM (
    SELECT source_id, report_date, slot,
        max(hour_no) FILTER (kind = 'demand') AS hour_no,
        max(interval_no) FILTER (kind = 'demand') AS interval_no,
        max(time_label) FILTER (kind = 'demand') AS time_label,
        max(cell_value) FILTER (measure = 'demand_dayaf') AS demand_dayaf,
        max(cell_value) FILTER (measure = 'demand_houraf') AS demand_houraf,
        max(cell_value) FILTER (measure = 'demand_actual') AS demand_actual,
        max(cell_value) FILTER (measure = 'demand_net') AS demand_net,
        max(cell_value) FILTER (measure = 'solar_mw') AS solar_mw,
        max(cell_value) FILTER (measure = 'wind_mw') AS wind_mw,
        max(cell_value) FILTER (measure = 'geothermal_mw') AS geothermal_mw,
        max(cell_value) FILTER (measure = 'biomass_mw') AS biomass_mw,
        max(cell_value) FILTER (measure = 'biogas_mw') AS biogas_mw,
        max(cell_value) FILTER (measure = 'sm_hydro_mw') AS sm_hydro_mw,
        max(cell_value) FILTER (measure = 'battery_mw') AS battery_mw,
        max(cell_value) FILTER (measure = 'renewable_mw') AS renewable_mw,
        max(cell_value) FILTER (measure = 'natgas_mw') AS natgas_mw,
        max(cell_value) FILTER (measure = 'lg_hydro_mw') AS lg_hydro_mw,
        max(cell_value) FILTER (measure = 'imports_mw') AS imports_mw,
        max(cell_value) FILTER (measure = 'nuclear_mw') AS nuclear_mw,
        max(cell_value) FILTER (measure = 'coal_mw') AS coal_mw,
        max(cell_value) FILTER (measure = 'other_mw') AS other_mw,
        max(cell_value) FILTER (measure = 'imports_co2') AS imports_co2,
        max(cell_value) FILTER (measure = 'natgas_co2') AS natgas_co2,
        max(cell_value) FILTER (measure = 'biogas_co2') AS biogas_co2,
        max(cell_value) FILTER (measure = 'biomass_co2') AS biomass_co2,
        max(cell_value) FILTER (measure = 'geothermal_co2') AS geothermal_co2,
        max(cell_value) FILTER (measure = 'coal_co2') AS coal_co2
    FROM report_cells WHERE chosen
    GROUP BY source_id, report_date, slot HAVING count(DISTINCT kind) = 5
)
LEFT JOIN current_releases USING (source_id)
LEFT JOIN entries USING (source_id, fetched_at, report_date, hour_no, interval_no)
WHERE hour_no IS NOT NULL
