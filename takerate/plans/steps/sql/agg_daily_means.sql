SELECT barcode, rr_dt, avg(rate) AS rk, avg(spp) AS spp FROM kept_lines WHERE is_trade GROUP BY ALL
