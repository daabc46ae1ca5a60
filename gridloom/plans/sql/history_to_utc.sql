-- uses: stored_rows, daylight_saving
SELECT row_id, source_id, slot_time,
    CASE WHEN slot_time < spring OR slot_time >= autumn THEN 8
        WHEN slot_time < spring + INTERVAL 1 HOUR THEN NULL
        WHEN slot_time < autumn - INTERVAL 1 HOUR THEN 7
        WHEN row_number() OVER (PARTITION BY source_id, slot_time ORDER BY row_id) % 2 = 1 THEN 7
        ELSE 8 END AS utc_offset_hours,
    slot_time + to_hours(utc_offset_hours) AS utc_time
FROM stored_rows JOIN daylight_saving ON year_no = year(report_date)
WHERE valid_key
