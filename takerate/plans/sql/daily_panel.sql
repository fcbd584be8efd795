SELECT nm_id, rr_dt,
    coalesce(avg(trade_rate), 0) AS rk,
    coalesce(avg(trade_spp), 0) AS spp,
    coalesce(avg(trade_rate) + avg(trade_spp), 0) AS total
FROM (SELECT nm_id, unnest((SELECT list(rr_dt) FROM period_days)) AS rr_dt FROM kept_lines GROUP BY nm_id)
LEFT JOIN kept_lines USING (nm_id, rr_dt)
GROUP BY nm_id, rr_dt
