-- uses: slots_by_time
SELECT * EXCLUDE (n_reports, time_label, kinds) FROM slots_by_time
