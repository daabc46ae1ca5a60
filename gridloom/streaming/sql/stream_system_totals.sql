-- uses: readings
SELECT operator_id, time_bucket(INTERVAL 15 MINUTE, slot_time) - to_minutes(back) AS window_start,
    count(*) AS n_readings,
    sum(demand_actual) / 12 AS demand_mwh, sum(renewable_mw) / 12 AS renewable_mwh,
    sum(list_sum([imports_co2, natgas_co2, biogas_co2, biomass_co2, geothermal_co2, coal_co2])) / 12 AS co2_tonnes
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM readings)
GROUP BY ALL
