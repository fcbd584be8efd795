SELECT * FROM product_rows WHERE qr IN (SELECT qr FROM product_lines)
