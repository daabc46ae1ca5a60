-- The chosen reports' measures, lined up by time label.
-- uses: report_cells
SELECT source_id, report_date, hour_no, interval_no, count(DISTINCT kind)::INT AS n_reports,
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
    max(cell_value) FILTER (measure = 'coal_co2') AS coal_co2,
    max(time_label) FILTER (kind = 'demand') AS time_label, list(DISTINCT kind) AS kinds
FROM report_cells WHERE chosen AND first_of_time
GROUP BY source_id, report_date, hour_no, interval_no
