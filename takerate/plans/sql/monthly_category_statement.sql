SELECT subject_name, date_trunc('month', rr_dt)::DATE AS month_start,
    count(DISTINCT nullif(barcode, '')) AS n_barcodes,
    coalesce(sum(contribution), 0) AS commission_sum,
    coalesce(avg(trade_rate), 0) AS rk_avg,
    coalesce(avg(trade_spp), 0) AS spp_avg,
    coalesce(avg(trade_rate) + avg(trade_spp), 0) AS kvv,
    sum(commission_sum) OVER (PARTITION BY subject_name, year(month_start) ORDER BY month_start)
        AS commission_ytd
FROM dated_lines
GROUP BY subject_name, month_start
