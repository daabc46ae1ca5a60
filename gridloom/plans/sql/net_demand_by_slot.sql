-- uses: slots_by_time
SELECT source_id, report_date, hour_no, interval_no, demand_net FROM slots_by_time
WHERE list_contains(kinds, 'net_demand')
