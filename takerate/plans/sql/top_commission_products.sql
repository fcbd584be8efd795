SELECT product_type,
    row_number() OVER (PARTITION BY product_type ORDER BY round(commission_sum, 2) DESC, qr)::INTEGER
        AS place,
    qr, product, commission_sum
FROM (SELECT qr, coalesce(sum(contribution), 0) AS commission_sum FROM product_lines GROUP BY qr)
JOIN first_product USING (qr)
QUALIFY place <= 10
