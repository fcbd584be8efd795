SELECT qr, product,
    (SELECT count(DISTINCT barcode) FROM map_rows m WHERE m.qr = p.qr) AS n_barcodes,
    last_sale_day, ((FROM anchor) - last_sale_day)::INTEGER AS idle_days
FROM first_product p
LEFT JOIN (
    SELECT qr, max(rr_dt) AS last_sale_day
    FROM dated_lines JOIN map_rows USING (barcode)
    WHERE is_sale
    GROUP BY qr
) USING (qr)
WHERE qr NOT IN (SELECT qr FROM product_lines)
