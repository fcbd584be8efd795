SELECT
    CASE
        WHEN day_cell = '' THEN 'undated'
        WHEN rr_dt IS NULL THEN 'malformed_date'
        WHEN rr_dt <= (FROM anchor) - 30 THEN 'before_window'
        WHEN NOT is_reported THEN 'ignored_type'
        WHEN barcode NOT IN (SELECT barcode FROM map_rows) THEN 'unmapped'
        WHEN barcode NOT IN (SELECT barcode FROM map_rows JOIN product_rows USING (qr))
            THEN 'unknown_product'
        ELSE 'reported'
    END AS fate,
    count(*) AS n_lines, coalesce(sum(retail), 0) AS retail_sum, coalesce(sum(pay), 0) AS pay_sum
FROM lines
GROUP BY fate
