SELECT barcode, rr_dt, avg(trade_rate) AS rk, avg(trade_spp) AS spp
FROM (SELECT barcode, unnest((SELECT list(rr_dt) FROM period_days)) AS rr_dt FROM kept_lines GROUP BY barcode)
LEFT JOIN kept_lines USING (barcode, rr_dt)
GROUP BY barcode, rr_dt
