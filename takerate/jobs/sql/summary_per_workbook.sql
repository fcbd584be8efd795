WITH book_cells AS (
    SELECT workbook, coalesce(cells[list_position(header, 'barcode')], '') AS barcode,
        cells[list_position(header, 'supplier_oper_name')] AS kind,
        cells[list_position(header, 'rr_dt')] AS day_cell,
        [
            CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
            FOR cell IN [
                replace(cells[list_position(header, name)], ',', '.')
                FOR name IN ['retail_amount', 'ppvz_for_pay', 'ppvz_spp_prc']
            ]
        ] AS amounts
    FROM tab_rows
    WHERE tab_name = 'operations' AND list_has_all(
        header, ['barcode', 'supplier_oper_name', 'rr_dt', 'retail_amount', 'ppvz_for_pay', 'ppvz_spp_prc']
    )
),
book_lines AS (
    SELECT workbook, barcode, kind, amounts[1] AS retail, amounts[2] AS pay,
        CASE WHEN regexp_full_match(day_cell, '(?s)\d{4}-\d\d-\d\d([T ].*)?') AND day_cell NOT LIKE '0000%'
            THEN try_cast(left(day_cell, 10) AS DATE) END AS rr_dt,
        max(rr_dt) OVER (PARTITION BY workbook) AS anchor_day,
        CASE kind WHEN 'Продажа' THEN retail - pay WHEN 'Возврат' THEN pay - retail ELSE -pay END
            AS contribution,
        if(kind = 'Логистика', NULL, if(retail > 0, (1 - pay / retail) * 100, 0)) AS trade_rate,
        if(kind = 'Логистика', NULL, amounts[3]) AS trade_spp
    FROM book_cells
),
book_map AS (
    SELECT workbook, coalesce(cells[list_position(header, 'barcode')], '') AS barcode,
        coalesce(cells[list_position(header, 'qr')], '') AS qr
    FROM tab_rows
    WHERE tab_name = 'match' AND list_has_all(header, ['barcode', 'qr'])
)
SELECT workbook, qr, anchor_day,
    coalesce(sum(contribution), 0) AS commission_sum,
    coalesce(avg(trade_rate), 0) AS rk_avg,
    coalesce(avg(trade_spp), 0) AS spp_avg,
    coalesce(avg(trade_rate) + avg(trade_spp), 0) AS kvv
FROM book_lines JOIN book_map USING (workbook, barcode)
WHERE kind IN ('Продажа', 'Возврат', 'Логистика') AND anchor_day - rr_dt < 30
GROUP BY workbook, qr, anchor_day
