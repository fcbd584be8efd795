SELECT l.row_id, m.row_id AS map_row_id, p.row_id AS product_row_id, barcode, qr, product_type, product
FROM text_lines l LEFT JOIN map_rows m USING (barcode) LEFT JOIN product_rows p USING (qr)
