-- uses: stored_rows
SELECT DISTINCT source_id, 0::BIGINT AS line_no,
    'date,month,day,weekday,hour,interval,5min_ending,demand_DayAF,demand_HourAF,demand_actual,demand_net,wind_curtail_MW,solar_curtail_MW,solar_MW,wind_MW,geothermal_MW,biomass_MW,biogas_MW,sm_hydro_MW,battery_MW,renewable_MW,natgas_MW,lg_hydro_MW,imports_MW,nuclear_MW,coal_MW,other_MW,imports_co2,natgas_co2,biogas_co2,biomass_co2,geothermal_co2,coal_co2'
        AS line_text
FROM stored_rows
UNION ALL
SELECT source_id, row_number() OVER (PARTITION BY source_id ORDER BY report_date, row_id),
    array_to_string(list_transform(
        [strftime(report_date, '%m/%d/%Y')]
        || [month_no, day_no, weekday_no, hour_no, interval_no]::VARCHAR[]
        || [CASE WHEN regexp_matches(label, '[,"]') THEN '"' || replace(label, '"', '""') || '"' ELSE label END]
        || [demand_dayaf, demand_houraf, demand_actual, demand_net]::VARCHAR[]
        || [wind_curtail_mw, solar_curtail_mw]::VARCHAR[]
        || [solar_mw, wind_mw, geothermal_mw, biomass_mw, biogas_mw, sm_hydro_mw, battery_mw, renewable_mw, natgas_mw,
            lg_hydro_mw, imports_mw, nuclear_mw, coal_mw, other_mw, imports_co2, natgas_co2, biogas_co2, biomass_co2,
            geothermal_co2, coal_co2]::VARCHAR[],
        lambda field: coalesce(field, '')), ',')
FROM (SELECT *, regexp_replace(time_label, '[\r\n]', '', 'g') AS label FROM stored_rows)
