-- Each source's saved cursor, or the day before its start date.
SELECT *,
    CASE WHEN regexp_full_match(latest_text, '\d\d?/\d\d?/\d{4}')
        THEN try_strptime(latest_text, '%m/%d/%Y')::DATE END AS latest,
    CASE WHEN regexp_full_match(start_text, '\d\d?/\d\d?/\d{4}')
        THEN try_strptime(start_text, '%m/%d/%Y')::DATE END AS first_day,
    coalesce(latest, first_day - 1) AS cursor_date
FROM ingest_state
