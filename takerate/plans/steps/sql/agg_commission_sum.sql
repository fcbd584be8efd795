SELECT qr, count(*) AS n_lines, coalesce(sum(contribution), 0) AS commission_sum
FROM product_lines
GROUP BY qr
