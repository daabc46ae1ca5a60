-- uses: readings
SELECT source_id, report_date, check_name, count(stated - computed) AS n_checked,
    count(*) FILTER (100 * abs(stated - computed) > abs(stated)) AS n_failed, max(abs(stated - computed)) AS max_gap
FROM (
    SELECT source_id, report_date, unnest(['net_demand', 'renewables', 'supply']) AS check_name,
        unnest([demand_net, renewable_mw, demand_actual])::BIGINT AS stated,
        unnest([
            demand_actual::BIGINT - solar_mw - wind_mw,
            solar_mw::BIGINT + wind_mw + geothermal_mw + biomass_mw + biogas_mw + sm_hydro_mw,
            battery_mw::BIGINT + renewable_mw + natgas_mw + lg_hydro_mw + imports_mw + nuclear_mw + coal_mw + other_mw]) AS computed
    FROM readings
)
GROUP BY ALL
