-- uses: slots_by_time
SELECT source_id, report_date, hour_no, interval_no,
    battery_mw, renewable_mw, natgas_mw, lg_hydro_mw, imports_mw, nuclear_mw, coal_mw, other_mw
FROM slots_by_time WHERE list_contains(kinds, 'supply')
