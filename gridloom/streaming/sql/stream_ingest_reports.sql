-- uses: fact_by_position, source_cursors
SELECT f.* FROM fact_by_position f JOIN source_cursors USING (source_id)
WHERE report_date > cursor_date AND report_date < DATE '2024-03-14'
