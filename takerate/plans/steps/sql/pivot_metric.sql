WITH panel AS (
    SELECT qr, rr_dt,
        coalesce(avg(trade_rate), 0) AS rk,
        coalesce(avg(trade_spp), 0) AS spp,
        coalesce(avg(trade_rate) + avg(trade_spp), 0) AS total
    FROM (SELECT qr, unnest((SELECT list(rr_dt) FROM period_days)) AS rr_dt FROM product_lines GROUP BY qr)
    LEFT JOIN product_lines USING (qr, rr_dt)
    GROUP BY qr, rr_dt
)
SELECT qr,
    sum(total) FILTER (day_no = 1) AS d01, sum(total) FILTER (day_no = 2) AS d02,
    sum(total) FILTER (day_no = 3) AS d03, sum(total) FILTER (day_no = 4) AS d04,
    sum(total) FILTER (day_no = 5) AS d05, sum(total) FILTER (day_no = 6) AS d06,
    sum(total) FILTER (day_no = 7) AS d07, sum(total) FILTER (day_no = 8) AS d08,
    sum(total) FILTER (day_no = 9) AS d09, sum(total) FILTER (day_no = 10) AS d10,
    sum(total) FILTER (day_no = 11) AS d11, sum(total) FILTER (day_no = 12) AS d12,
    sum(total) FILTER (day_no = 13) AS d13, sum(total) FILTER (day_no = 14) AS d14,
    sum(total) FILTER (day_no = 15) AS d15, sum(total) FILTER (day_no = 16) AS d16,
    sum(total) FILTER (day_no = 17) AS d17, sum(total) FILTER (day_no = 18) AS d18,
    sum(total) FILTER (day_no = 19) AS d19, sum(total) FILTER (day_no = 20) AS d20,
    sum(total) FILTER (day_no = 21) AS d21, sum(total) FILTER (day_no = 22) AS d22,
    sum(total) FILTER (day_no = 23) AS d23, sum(total) FILTER (day_no = 24) AS d24,
    sum(total) FILTER (day_no = 25) AS d25, sum(total) FILTER (day_no = 26) AS d26,
    sum(total) FILTER (day_no = 27) AS d27, sum(total) FILTER (day_no = 28) AS d28,
    sum(total) FILTER (day_no = 29) AS d29, sum(total) FILTER (day_no = 30) AS d30
FROM panel JOIN period_days USING (rr_dt)
GROUP BY qr
