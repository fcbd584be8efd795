SELECT anchor_day, qr,
    coalesce(sum(contribution), 0) AS commission_sum,
    coalesce(avg(trade_rate), 0) AS rk_avg,
    coalesce(avg(trade_spp), 0) AS spp_avg,
    coalesce(avg(trade_rate) + avg(trade_spp), 0) AS kvv
FROM (SELECT *, rr_dt + unnest(range(30))::INTEGER AS anchor_day FROM dated_lines)
JOIN map_rows USING (barcode)
WHERE anchor_day <= (FROM anchor)
GROUP BY anchor_day, qr
