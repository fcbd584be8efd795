WITH ties AS (
    SELECT barcode, 'qr' AS kind, qr AS tie FROM map_rows WHERE barcode <> ''
    UNION
    SELECT barcode, 'nm_id', nm_id FROM text_lines WHERE barcode <> ''
),
reachable AS (
    SELECT barcode, barcode AS other FROM ties
    UNION
    SELECT r.barcode, b.barcode
    FROM reachable r
    JOIN ties a ON a.barcode = r.other AND a.tie <> ''
    JOIN ties b ON b.kind = a.kind AND b.tie = a.tie
)
SELECT r.barcode, min(other) AS family, count(DISTINCT other) AS n_barcodes,
    count(DISTINCT nullif(qr, '')) AS n_products
FROM reachable r LEFT JOIN map_rows m ON m.barcode = r.other
GROUP BY r.barcode
