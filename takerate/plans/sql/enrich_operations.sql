SELECT l.row_id, m.row_id AS map_row_id, p.row_id AS product_row_id, c.row_id AS card_row_id,
    l.barcode, l.nm_id, l.supplier_oper_name, l.rr_dt,
    m.qr, m.cost_price, p.product_type, p.product, c.nmid, c.updated_at
FROM text_lines l
LEFT JOIN map_rows m ON m.barcode = l.barcode
LEFT JOIN product_rows p ON p.qr = m.qr
LEFT JOIN card_rows c ON c.nmid = l.nm_id
