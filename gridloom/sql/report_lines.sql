-- The unquoted fields of every non-empty line of every file.
SELECT file_id, line_no,
    list_transform(regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1), lambda f:
        CASE WHEN f LIKE '"%'
            THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(f, '^"(?:[^"]|"")*"?',
                '')
            ELSE f END) AS fields
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM (
        SELECT DISTINCT file_id, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '[^\r\n]+') AS lines
        FROM report_files
    )
)
