SELECT r.row_id, r.barcode, r.rr_dt, r.pay AS return_pay, s.row_id AS sale_row_id, s.pay AS sale_pay,
    (r.rr_dt - s.rr_dt)::INTEGER AS days_after_sale
FROM (FROM dated_lines WHERE is_return) r
LEFT JOIN (FROM dated_lines WHERE is_sale AND barcode <> '' AND retail > 0) s
    ON s.barcode = r.barcode AND s.retail = r.retail AND s.rr_dt BETWEEN r.rr_dt - 30 AND r.rr_dt
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY s.rr_dt DESC, s.row_id DESC) = 1
