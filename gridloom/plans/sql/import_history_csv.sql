-- uses: archive_rows
SELECT * FROM archive_rows
