SELECT 'qr' AS report, *
FROM (
    SELECT 'operations' AS stage, count(*) AS n_rows, 12 AS n_cols, NULL::DOUBLE AS commission_total
    FROM operations
    UNION ALL SELECT 'barcode_map', count(*), 4, NULL FROM barcode_map
    UNION ALL SELECT 'products', count(*), 7, NULL FROM products
    UNION ALL SELECT 'kept', count(*), 7, NULL FROM barcode_lines
    UNION ALL SELECT 'keys', count(DISTINCT qr), 5, NULL FROM product_lines
    UNION ALL
    SELECT 'written', count(DISTINCT qr), (SELECT 11 + 3 * count(*)::INTEGER FROM period_days),
        coalesce(sum(contribution), 0)
    FROM product_lines SEMI JOIN product_rows USING (qr)
)
