SELECT qr, create_date, se, product_type, product, link_photo,
    '=IMAGE(INDIRECT("RC[-1]"; FALSE))' AS product_image, '' AS account,
    created_at, updated_at, barcode, nmid, subject_name, sa_name, photo_link,
    product_image AS card_image
FROM (SELECT coalesce(COLUMNS(*), '') FROM barcode_facts)
