SELECT l.row_id, c.row_id AS card_row_id, nm_id, nmid, updated_at
FROM text_lines l LEFT JOIN card_rows c ON nmid = nm_id
