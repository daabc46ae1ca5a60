-- uses: slots_by_time
SELECT source_id, report_date, hour_no, interval_no, solar_mw, wind_mw, geothermal_mw, biomass_mw, biogas_mw,
    sm_hydro_mw
FROM slots_by_time WHERE list_contains(kinds, 'renewables')
