SELECT row_id, barcode, supplier_oper_name, rr_dt, retail, pay, spp
FROM lines
WHERE is_reported
