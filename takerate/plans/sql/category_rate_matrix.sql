WITH panel AS (
    SELECT subject_name, rr_dt,
        coalesce(avg(trade_rate), 0) AS rk,
        coalesce(avg(trade_spp), 0) AS spp,
        coalesce(avg(trade_rate) + avg(trade_spp), 0) AS total
    FROM (SELECT subject_name, unnest((SELECT list(rr_dt) FROM period_days)) AS rr_dt FROM kept_lines GROUP BY subject_name)
    LEFT JOIN kept_lines USING (subject_name, rr_dt)
    GROUP BY subject_name, rr_dt
)
SELECT subject_name,
    sum(rk) FILTER (day_no = 1) AS d01, sum(rk) FILTER (day_no = 2) AS d02,
    sum(rk) FILTER (day_no = 3) AS d03, sum(rk) FILTER (day_no = 4) AS d04,
    sum(rk) FILTER (day_no = 5) AS d05, sum(rk) FILTER (day_no = 6) AS d06,
    sum(rk) FILTER (day_no = 7) AS d07, sum(rk) FILTER (day_no = 8) AS d08,
    sum(rk) FILTER (day_no = 9) AS d09, sum(rk) FILTER (day_no = 10) AS d10,
    sum(rk) FILTER (day_no = 11) AS d11, sum(rk) FILTER (day_no = 12) AS d12,
    sum(rk) FILTER (day_no = 13) AS d13, sum(rk) FILTER (day_no = 14) AS d14,
    sum(rk) FILTER (day_no = 15) AS d15, sum(rk) FILTER (day_no = 16) AS d16,
    sum(rk) FILTER (day_no = 17) AS d17, sum(rk) FILTER (day_no = 18) AS d18,
    sum(rk) FILTER (day_no = 19) AS d19, sum(rk) FILTER (day_no = 20) AS d20,
    sum(rk) FILTER (day_no = 21) AS d21, sum(rk) FILTER (day_no = 22) AS d22,
    sum(rk) FILTER (day_no = 23) AS d23, sum(rk) FILTER (day_no = 24) AS d24,
    sum(rk) FILTER (day_no = 25) AS d25, sum(rk) FILTER (day_no = 26) AS d26,
    sum(rk) FILTER (day_no = 27) AS d27, sum(rk) FILTER (day_no = 28) AS d28,
    sum(rk) FILTER (day_no = 29) AS d29, sum(rk) FILTER (day_no = 30) AS d30
FROM panel JOIN period_days USING (rr_dt)
GROUP BY subject_name
