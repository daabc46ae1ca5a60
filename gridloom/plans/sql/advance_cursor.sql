-- uses: advanced_cursors
SELECT source_id, cursor_date, new_cursor, epoch_ms((new_cursor + 1)::TIMESTAMP) AS next_day_key_ms
FROM advanced_cursors
