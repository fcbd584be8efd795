SELECT dimension, dim_key, count(*) AS n_rows, count(DISTINCT cells) AS n_variants,
    min(row_id) AS first_row_id
FROM (
    SELECT 'barcode_map' AS dimension, barcode AS dim_key, row_id, [qr, cost_price] AS cells FROM map_rows
    UNION ALL
    SELECT 'products', qr, row_id, [create_date, se, product_type, product, link_photo] FROM product_rows
    UNION ALL
    SELECT 'cards', nmid, row_id, [created_at, updated_at, description, photos] FROM card_rows
)
GROUP BY dimension, dim_key
HAVING n_rows > 1
