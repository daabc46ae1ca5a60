-- The five kinds of report and their series, in the order in which names are tested.
FROM (VALUES
    (1, 'co2', 'emissions', ['imports_co2', 'natgas_co2', 'biogas_co2', 'biomass_co2', 'geothermal_co2', 'coal_co2']),
    (2, 'netdemand', 'net_demand', [NULL, NULL, 'demand_net']),
    (3, 'demand', 'demand', ['demand_dayaf', 'demand_houraf', 'demand_actual']),
    (4, 'renewables', 'renewables', ['solar_mw', 'wind_mw', 'geothermal_mw', 'biomass_mw', 'biogas_mw', 'sm_hydro_mw']),
    (5, 'supply', 'supply',
        ['renewable_mw', 'natgas_mw', 'lg_hydro_mw', 'imports_mw', 'battery_mw', 'nuclear_mw', 'coal_mw', 'other_mw'])
) AS kinds(priority, word, kind, measures)
