-- uses: file_grades
SELECT source_id, report_date, count(*) AS n_files, count(*) FILTER (status != 'OK') AS n_issues,
    CASE WHEN n_issues = 0 THEN 'Data quality OK' ELSE 'DATA QUALITY ISSUES DETECTED' END AS verdict,
    CASE WHEN n_issues > 0 THEN string_agg(file_name || ': ' || status, chr(10) ORDER BY file_id) END AS listing
FROM file_grades GROUP BY source_id, report_date
