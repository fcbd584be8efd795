WITH trades AS (SELECT * FROM dated_lines JOIN map_rows USING (barcode) WHERE is_trade),
grid AS (
    SELECT qr, unnest((SELECT list(rr_dt) FROM period_days)) AS rr_dt FROM trades WHERE age < 30 GROUP BY qr
)
SELECT g.qr, g.rr_dt, count(t.qr) AS n_lines, avg(rate) AS rk_week, avg(spp) AS spp_week
FROM grid g LEFT JOIN trades t ON t.qr = g.qr AND t.rr_dt BETWEEN g.rr_dt - 6 AND g.rr_dt
GROUP BY ALL
