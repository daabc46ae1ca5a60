-- The first row of each valid slot key.
-- uses: stored_rows
SELECT *, imports_co2::BIGINT + natgas_co2 + biogas_co2 + biomass_co2 + geothermal_co2 + coal_co2 AS emissions
FROM stored_rows
WHERE valid_key AND row_id IN (SELECT min(row_id) FROM grid_history
    GROUP BY source_id, report_date, hour_no, interval_no)
