SELECT row_id, workbook,
    coalesce(cells[list_position(header, 'barcode')], '') AS barcode,
    coalesce(cells[list_position(header, 'nm_id')], '') AS nm_id,
    coalesce(cells[list_position(header, 'sa_name')], '') AS sa_name,
    coalesce(cells[list_position(header, 'subject_name')], '') AS subject_name,
    coalesce(cells[list_position(header, 'supplier_oper_name')], '') AS supplier_oper_name,
    coalesce(cells[list_position(header, 'rr_dt')], '') AS rr_dt,
    coalesce(cells[list_position(header, 'retail_amount')], '') AS retail_amount,
    coalesce(cells[list_position(header, 'ppvz_for_pay')], '') AS ppvz_for_pay,
    coalesce(cells[list_position(header, 'ppvz_spp_prc')], '') AS ppvz_spp_prc
FROM tab_rows
WHERE tab_name = 'operations' AND list_has_all(header, [
    'barcode', 'nm_id', 'sa_name', 'subject_name', 'supplier_oper_name', 'rr_dt',
    'retail_amount', 'ppvz_for_pay', 'ppvz_spp_prc'
])
