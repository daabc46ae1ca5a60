-- uses: slots_by_time
SELECT * EXCLUDE (time_label, kinds) FROM slots_by_time
