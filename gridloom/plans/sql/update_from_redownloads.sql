-- uses: slots_by_time
SELECT row_id, source_id, report_date, hour_no, interval_no,
    list_sum([
        coalesce(p.demand_dayaf, h.demand_dayaf) IS DISTINCT FROM h.demand_dayaf,
        coalesce(p.demand_houraf, h.demand_houraf) IS DISTINCT FROM h.demand_houraf,
        coalesce(p.demand_actual, h.demand_actual) IS DISTINCT FROM h.demand_actual,
        coalesce(p.demand_net, h.demand_net) IS DISTINCT FROM h.demand_net,
        coalesce(p.solar_mw, h.solar_mw) IS DISTINCT FROM h.solar_mw,
        coalesce(p.wind_mw, h.wind_mw) IS DISTINCT FROM h.wind_mw,
        coalesce(p.geothermal_mw, h.geothermal_mw) IS DISTINCT FROM h.geothermal_mw,
        coalesce(p.biomass_mw, h.biomass_mw) IS DISTINCT FROM h.biomass_mw,
        coalesce(p.biogas_mw, h.biogas_mw) IS DISTINCT FROM h.biogas_mw,
        coalesce(p.sm_hydro_mw, h.sm_hydro_mw) IS DISTINCT FROM h.sm_hydro_mw,
        coalesce(p.battery_mw, h.battery_mw) IS DISTINCT FROM h.battery_mw,
        coalesce(p.renewable_mw, h.renewable_mw) IS DISTINCT FROM h.renewable_mw,
        coalesce(p.natgas_mw, h.natgas_mw) IS DISTINCT FROM h.natgas_mw,
        coalesce(p.lg_hydro_mw, h.lg_hydro_mw) IS DISTINCT FROM h.lg_hydro_mw,
        coalesce(p.imports_mw, h.imports_mw) IS DISTINCT FROM h.imports_mw,
        coalesce(p.nuclear_mw, h.nuclear_mw) IS DISTINCT FROM h.nuclear_mw,
        coalesce(p.coal_mw, h.coal_mw) IS DISTINCT FROM h.coal_mw,
        coalesce(p.other_mw, h.other_mw) IS DISTINCT FROM h.other_mw,
        coalesce(p.imports_co2, h.imports_co2) IS DISTINCT FROM h.imports_co2,
        coalesce(p.natgas_co2, h.natgas_co2) IS DISTINCT FROM h.natgas_co2,
        coalesce(p.biogas_co2, h.biogas_co2) IS DISTINCT FROM h.biogas_co2,
        coalesce(p.biomass_co2, h.biomass_co2) IS DISTINCT FROM h.biomass_co2,
        coalesce(p.geothermal_co2, h.geothermal_co2) IS DISTINCT FROM h.geothermal_co2,
        coalesce(p.coal_co2, h.coal_co2) IS DISTINCT FROM h.coal_co2
    ]::INT[])::INT AS n_changed,
    coalesce(p.demand_dayaf, h.demand_dayaf) AS demand_dayaf,
    coalesce(p.demand_houraf, h.demand_houraf) AS demand_houraf,
    coalesce(p.demand_actual, h.demand_actual) AS demand_actual, coalesce(p.demand_net, h.demand_net) AS demand_net,
    coalesce(p.solar_mw, h.solar_mw) AS solar_mw, coalesce(p.wind_mw, h.wind_mw) AS wind_mw,
    coalesce(p.geothermal_mw, h.geothermal_mw) AS geothermal_mw, coalesce(p.biomass_mw, h.biomass_mw) AS biomass_mw,
    coalesce(p.biogas_mw, h.biogas_mw) AS biogas_mw, coalesce(p.sm_hydro_mw, h.sm_hydro_mw) AS sm_hydro_mw,
    coalesce(p.battery_mw, h.battery_mw) AS battery_mw, coalesce(p.renewable_mw, h.renewable_mw) AS renewable_mw,
    coalesce(p.natgas_mw, h.natgas_mw) AS natgas_mw, coalesce(p.lg_hydro_mw, h.lg_hydro_mw) AS lg_hydro_mw,
    coalesce(p.imports_mw, h.imports_mw) AS imports_mw, coalesce(p.nuclear_mw, h.nuclear_mw) AS nuclear_mw,
    coalesce(p.coal_mw, h.coal_mw) AS coal_mw, coalesce(p.other_mw, h.other_mw) AS other_mw,
    coalesce(p.imports_co2, h.imports_co2) AS imports_co2, coalesce(p.natgas_co2, h.natgas_co2) AS natgas_co2,
    coalesce(p.biogas_co2, h.biogas_co2) AS biogas_co2, coalesce(p.biomass_co2, h.biomass_co2) AS biomass_co2,
    coalesce(p.geothermal_co2, h.geothermal_co2) AS geothermal_co2, coalesce(p.coal_co2, h.coal_co2) AS coal_co2
FROM grid_history h JOIN slots_by_time p USING (source_id, report_date, hour_no, interval_no)
WHERE n_changed > 0
