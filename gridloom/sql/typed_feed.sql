-- Every feed line with its typed values.
SELECT *, coalesce(feed_date IS NOT NULL AND hour_no BETWEEN 0 AND 24 AND interval_no BETWEEN 1 AND 12, false) AS valid
FROM (
    SELECT line_id, source_id, fetched_at,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(date_text[:10] AS DATE) END AS feed_date,
        CASE WHEN regexp_full_match(hour_text, ' *-?\d+(\.0+)? *')
            THEN try_cast(trim(hour_text)::DOUBLE AS INT) END AS hour_no,
        CASE WHEN regexp_full_match(interval_text, ' *-?\d+(\.0+)? *')
            THEN try_cast(trim(interval_text)::DOUBLE AS INT) END AS interval_no,
        CASE WHEN regexp_full_match(wind_text, ' *-?\d+(\.\d+)? *') THEN trim(wind_text)::DOUBLE END AS wind,
        CASE WHEN regexp_full_match(solar_text, ' *-?\d+(\.\d+)? *') THEN trim(solar_text)::DOUBLE END AS solar
    FROM feed_lines
)
