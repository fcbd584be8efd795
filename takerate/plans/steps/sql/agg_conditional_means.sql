SELECT qr, avg(trade_rate) AS rk_avg, avg(trade_spp) AS spp_avg FROM product_lines GROUP BY qr
