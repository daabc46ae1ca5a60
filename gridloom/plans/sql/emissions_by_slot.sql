-- uses: slots_by_time
SELECT source_id, report_date, hour_no, interval_no, COLUMNS('_co2$') FROM slots_by_time
WHERE list_contains(kinds, 'emissions')
