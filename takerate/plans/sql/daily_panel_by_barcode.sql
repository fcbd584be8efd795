SELECT barcode, rr_dt,
    coalesce(avg(trade_rate), 0) AS rk,
    coalesce(avg(trade_spp), 0) AS spp,
    coalesce(avg(trade_rate) + avg(trade_spp), 0) AS total
FROM (SELECT barcode, unnest((SELECT list(rr_dt) FROM period_days)) AS rr_dt FROM kept_lines GROUP BY barcode)
LEFT JOIN kept_lines USING (barcode, rr_dt)
GROUP BY barcode, rr_dt
