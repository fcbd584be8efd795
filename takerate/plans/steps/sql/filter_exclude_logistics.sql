SELECT row_id, barcode, supplier_oper_name, rr_dt, retail, pay, spp
FROM kept_lines
WHERE NOT is_logistics
