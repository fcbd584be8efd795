SELECT * EXCLUDE (row_id), row_id IS NOT NULL AS found
FROM (SELECT DISTINCT qr FROM product_lines) LEFT JOIN first_product USING (qr)
