-- uses: file_layout, report_slots
SELECT source_id, report_date, slot, month(report_date)::INT AS month_no, day(report_date)::INT AS day_no,
    dayofweek(report_date)::INT AS weekday_no, hour_no, interval_no, time_label
FROM file_layout JOIN report_slots USING (file_id)
WHERE chosen AND kind = 'demand' AND valid_label
