-- uses: source_cursors
SELECT source_id,
    CASE WHEN latest IS NOT NULL THEN 'resume' WHEN first_day IS NOT NULL
        THEN 'first_run' ELSE 'bad_start' END AS run_mode,
    cursor_date, strftime(cursor_date, '%m/%d/%Y') AS cursor_text,
    (CASE WHEN cursor_date > DATE '2024-03-13' THEN 0 ELSE DATE '2024-03-13' - cursor_date END)::INT AS days_behind
FROM source_cursors
