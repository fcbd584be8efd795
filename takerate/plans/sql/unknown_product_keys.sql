SELECT qr, count(*) AS n_lines, count(DISTINCT barcode) AS n_barcodes,
    coalesce(sum(contribution), 0) AS commission_sum,
    (SELECT min(p.qr) FROM product_rows p WHERE lower(trim(p.qr, ' ')) = lower(trim(l.qr, ' '))) AS near_qr
FROM product_lines l ANTI JOIN product_rows USING (qr)
GROUP BY qr
