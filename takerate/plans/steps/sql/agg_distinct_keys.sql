SELECT DISTINCT qr FROM product_lines
