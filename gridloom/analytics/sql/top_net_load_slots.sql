-- uses: readings
SELECT operator_id, (row_number()
    OVER (PARTITION BY operator_id ORDER BY sum(demand_net) DESC, slot_time))::INT AS rank_no,
    slot_time, count(*) AS n_sources, sum(demand_net)::BIGINT AS net_mw, sum(solar_mw)::BIGINT AS solar_mw,
    sum(wind_mw)::BIGINT AS wind_mw, sum(battery_mw)::BIGINT AS battery_mw, sum(natgas_mw)::BIGINT AS natgas_mw,
    sum(imports_mw)::BIGINT AS imports_mw
FROM readings WHERE demand_net IS NOT NULL
GROUP BY operator_id, slot_time QUALIFY rank_no <= 100
