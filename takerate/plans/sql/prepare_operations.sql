SELECT row_id, map_row_id, barcode, qr, supplier_oper_name, rr_dt, retail, pay, spp, rate, contribution
FROM barcode_lines
