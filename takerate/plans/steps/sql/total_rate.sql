SELECT qr, avg(trade_rate) AS rk_avg, avg(trade_spp) AS spp_avg, rk_avg + spp_avg AS kvv
FROM product_lines
GROUP BY qr
