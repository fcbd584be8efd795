SELECT supplier_oper_name, count(*) AS n_lines, count(DISTINCT nullif(barcode, '')) AS n_barcodes,
    coalesce(sum(pay), 0) AS pay_sum,
    CASE lower(trim(supplier_oper_name, ' '))
        WHEN 'продажа' THEN 'Продажа' WHEN 'возврат' THEN 'Возврат' WHEN 'логистика' THEN 'Логистика'
    END AS resembles
FROM lines
WHERE NOT is_reported AND rr_dt > (FROM anchor) - 30
GROUP BY supplier_oper_name
