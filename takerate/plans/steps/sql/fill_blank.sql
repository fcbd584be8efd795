SELECT coalesce(COLUMNS(*), '')
FROM (SELECT barcode, qr, create_date, se, product_type, product, link_photo FROM barcode_facts)
