SELECT l.row_id, barcode, m.row_id AS map_row_id, qr
FROM text_lines l LEFT JOIN map_rows m USING (barcode)
