SELECT qr, count(*) AS n_lines, count(*) FILTER (retail IS NULL OR retail <= 0) AS n_zeroed,
    coalesce(avg(rate), 0) AS rk_avg,
    (1 - sum(pay) FILTER (retail > 0) / sum(retail) FILTER (retail > 0 AND pay IS NOT NULL)) * 100
        AS rk_weighted
FROM product_lines
WHERE is_trade
GROUP BY qr
