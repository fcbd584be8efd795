SELECT *, lag(rr_dt) OVER by_day AS previous_day, lag(total) OVER by_day AS previous_total
FROM (SELECT barcode, rr_dt, avg(trade_rate) + avg(trade_spp) AS total FROM dated_lines GROUP BY ALL)
WHERE total IS NOT NULL
WINDOW by_day AS (PARTITION BY barcode ORDER BY rr_dt)
QUALIFY round(abs(total - previous_total), 6) >= 5
