-- uses: report_cells
SELECT * EXCLUDE (usable, chosen, first_of_time) FROM report_cells WHERE usable
