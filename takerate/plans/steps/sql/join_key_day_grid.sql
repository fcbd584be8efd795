SELECT barcode, unnest((SELECT list(rr_dt) FROM period_days)) AS rr_dt FROM kept_lines GROUP BY barcode
