WITH described AS (
    SELECT * EXCLUDE (row_id), '=IMAGE(INDIRECT("RC[-1]"; FALSE))' AS product_image FROM first_product
),
summary AS (
    SELECT qr,
        coalesce(sum(contribution), 0) AS commission_sum,
        coalesce(avg(trade_rate), 0) AS rk_avg,
        coalesce(avg(trade_spp), 0) AS spp_avg,
        coalesce(avg(trade_rate) + avg(trade_spp), 0) AS kvv
    FROM product_lines
    GROUP BY qr
),
panel AS (
    SELECT qr, rr_dt,
        coalesce(avg(trade_rate), 0) AS rk,
        coalesce(avg(trade_spp), 0) AS spp,
        coalesce(avg(trade_rate) + avg(trade_spp), 0) AS total
    FROM (SELECT qr, unnest((SELECT list(rr_dt) FROM period_days)) AS rr_dt FROM product_lines GROUP BY qr)
    LEFT JOIN product_lines USING (qr, rr_dt)
    GROUP BY qr, rr_dt
),
cells AS (
    SELECT qr, rr_dt || unnest(['_RK', '_SPP', '_TOTAL']) AS label, unnest([rk, spp, total]) AS value
    FROM panel
)
SELECT *
FROM described
JOIN summary USING (qr)
JOIN (PIVOT cells ON label USING first(value) GROUP BY qr) USING (qr)
ORDER BY qr
