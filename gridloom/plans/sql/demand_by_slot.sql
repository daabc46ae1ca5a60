-- uses: slots_by_time
SELECT source_id, report_date, hour_no, interval_no, time_label, demand_dayaf, demand_houraf, demand_actual
FROM slots_by_time WHERE list_contains(kinds, 'demand')
