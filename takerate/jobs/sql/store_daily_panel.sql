SELECT qr, rr_dt,
    coalesce(avg(trade_rate), 0) AS rk,
    coalesce(avg(trade_spp), 0) AS spp,
    coalesce(avg(trade_rate) + avg(trade_spp), 0) AS total
FROM (SELECT qr, unnest((SELECT list(rr_dt) FROM period_days)) AS rr_dt FROM product_lines GROUP BY qr)
LEFT JOIN product_lines USING (qr, rr_dt)
GROUP BY qr, rr_dt
