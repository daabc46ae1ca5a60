-- uses: slots_by_time, current_releases, entries
SELECT source_id, report_date, month(report_date)::INT AS month_no, day(report_date)::INT AS day_no,
    dayofweek(report_date)::INT AS weekday_no, hour_no, interval_no, time_label,
    demand_dayaf, demand_houraf, demand_actual, demand_net,
    CASE WHEN report_date <= horizon THEN coalesce(wind, 0) END AS wind_curtail_mw,
    CASE WHEN report_date <= horizon THEN coalesce(solar, 0) END AS solar_curtail_mw, solar_mw, wind_mw,
    geothermal_mw, biomass_mw, biogas_mw, sm_hydro_mw, battery_mw, renewable_mw, natgas_mw, lg_hydro_mw, imports_mw,
    nuclear_mw, coal_mw, other_mw, imports_co2, natgas_co2, biogas_co2, biomass_co2, geothermal_co2, coal_co2
FROM slots_by_time
LEFT JOIN current_releases USING (source_id)
LEFT JOIN entries USING (source_id, fetched_at, report_date, hour_no, interval_no)
WHERE n_reports = 5
