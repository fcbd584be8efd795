WITH book_cells AS (
    SELECT workbook, row_id, coalesce(cells[list_position(header, 'barcode')], '') AS barcode,
        coalesce(cells[list_position(header, 'nm_id')], '') AS nm_id,
        cells[list_position(header, 'supplier_oper_name')] AS kind,
        regexp_replace(cells[list_position(header, 'rr_dt')], '^(\d\d)\.(\d\d)\.(\d{4})$', '\3-\2-\1') AS day_cell,
        [
            CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
            FOR cell IN [
                replace(cells[list_position(header, name)], ',', '.')
                FOR name IN ['retail_amount', 'ppvz_for_pay', 'ppvz_spp_prc']
            ]
        ] AS amounts
    FROM tab_rows
    WHERE tab_name = 'operations'
),
book_lines AS (
    SELECT workbook, row_id, barcode, nm_id, amounts[1] AS retail, amounts[2] AS pay,
        CASE WHEN regexp_full_match(day_cell, '(?s)\d{4}-\d\d-\d\d([T ].*)?') AND day_cell NOT LIKE '0000%'
            THEN try_cast(left(day_cell, 10) AS DATE) END AS rr_dt,
        max(rr_dt) OVER (PARTITION BY workbook) AS anchor_day,
        CASE kind WHEN 'Продажа' THEN retail - pay WHEN 'Возврат' THEN pay - retail ELSE -pay END
            AS contribution,
        if(kind = 'Логистика', NULL, if(retail > 0, (1 - pay / retail) * 100, 0)) AS trade_rate,
        if(kind = 'Логистика', NULL, amounts[3]) AS trade_spp
    FROM book_cells
    QUALIFY kind IN ('Продажа', 'Возврат', 'Логистика') AND anchor_day - rr_dt < 30
),
book_map AS (
    SELECT workbook, coalesce(cells[list_position(header, 'barcode')], '') AS barcode,
        coalesce(cells[list_position(header, 'qr')], '') AS qr
    FROM tab_rows
    WHERE tab_name = 'match'
),
book_cards AS (
    SELECT workbook, coalesce(cells[list_position(header, 'nmID')], '') AS nm_id,
        cells[list_position(header, 'photos')] AS photos,
        CASE WHEN json_valid(photos) THEN json_extract(photos, '$[0]') END AS photo,
        CASE WHEN json_exists(photo, '$.big') THEN photo -> '$.big' ELSE photo -> '$.url' END AS link,
        CASE WHEN json_type(link) = 'VARCHAR' THEN link ->> '$' ELSE '' END AS photo_link
    FROM tab_rows
    WHERE tab_name = 'cards'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY workbook, nm_id)
),
report_days AS (
    SELECT workbook, report, report_key, anchor_day, rr_dt, coalesce(sum(contribution), 0) AS commission,
        coalesce(avg(trade_rate) + avg(trade_spp), 0) AS total,
        min(row_id) AS first_row_id, arg_min(nm_id, row_id) AS nm_id
    FROM (
        SELECT *, unnest(['qr', 'barcode']) AS report, unnest([qr, barcode]) AS report_key
        FROM book_lines LEFT JOIN book_map USING (workbook, barcode)
    )
    WHERE report_key IS NOT NULL
    GROUP BY ALL
),
report_rows AS (
    SELECT workbook, report, report_key, anchor_day, sum(commission) AS commission, sum(total) AS total,
        arg_min(nm_id, first_row_id) AS nm_id
    FROM report_days
    GROUP BY ALL
),
figures AS (
    SELECT workbook, report, anchor_day, count(*) AS n_rows,
        count(*) FILTER (if(report = 'qr', link_photo, photo_link) <> '') AS n_photos,
        sum(commission) AS commission_total, sum(total) AS daily_total,
        bool_or(report = 'qr' AND p.qr IS NULL) AS has_unknown
    FROM report_rows LEFT JOIN book_cards USING (workbook, nm_id) LEFT JOIN first_product p ON p.qr = report_key
    GROUP BY ALL
),
sheets AS (
    SELECT workbook,
        bool_or(tab_name = 'match' AND list_has_all(header, ['barcode', 'qr']))
            AND bool_or(tab_name = 'operations' AND list_has_all(
                header, ['barcode', 'supplier_oper_name', 'rr_dt', 'retail_amount', 'ppvz_for_pay', 'ppvz_spp_prc']
            )) AS has_figures,
        bool_or(tab_name = 'cards' AND list_has_all(header, ['nmID', 'createdAt', 'updatedAt', 'photos']))
            AND bool_or(tab_name = 'operations' AND list_has_all(header, ['nm_id', 'sa_name', 'subject_name']))
            AS has_listings
    FROM tab_headers
    GROUP BY workbook
),
statuses AS (
    SELECT workbook, report,
        CASE WHEN NOT is_complete THEN 'bad_sheets' WHEN has_unknown THEN 'unknown_product'
            WHEN n_rows IS NULL THEN 'empty' ELSE 'published' END AS status
    FROM (
        SELECT workbook, unnest(['qr', 'barcode']) AS report,
            unnest([has_figures, has_figures AND has_listings]) AS is_complete
        FROM sheets
    )
    LEFT JOIN figures USING (workbook, report)
)
SELECT * FROM statuses
LEFT JOIN (SELECT * EXCLUDE (has_unknown), 'published' AS status FROM figures) USING (workbook, report, status)
