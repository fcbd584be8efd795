SELECT row_id,
    CASE WHEN rr_dt IS NOT NULL THEN 'stored' WHEN day_cell = '' THEN 'undated' ELSE 'malformed_date' END
        AS status,
    barcode, nm_id, supplier_oper_name, rr_dt, retail, pay, spp
FROM lines
