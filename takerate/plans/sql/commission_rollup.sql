SELECT ['type_se', 'type', NULL, 'all'][grouping(product_type, se) + 1] AS grain, product_type, se,
    coalesce(sum(contribution), 0) AS commission_sum,
    coalesce(avg(trade_rate), 0) AS rk_avg,
    coalesce(avg(trade_spp), 0) AS spp_avg,
    coalesce(avg(trade_rate) + avg(trade_spp), 0) AS kvv
FROM (
    SELECT l.*, coalesce(product_type, '') AS product_type, coalesce(se, '') AS se
    FROM product_lines l LEFT JOIN first_product USING (qr)
)
GROUP BY ROLLUP (product_type, se)
HAVING count(*) > 0
