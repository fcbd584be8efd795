-- The tables with '' for null text, and the lines typed, windowed and mapped.
WITH RECURSIVE text_lines AS (
    SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id, loaded_at)), ''), loaded_at FROM operations
),
map_rows AS (SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), '') FROM barcode_map),
product_rows AS (SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), '') FROM products),
card_rows AS (
    SELECT * EXCLUDE (photo, link),
        CASE WHEN json_type(link) = 'VARCHAR' THEN link ->> '$' ELSE '' END AS photo_link
    FROM (
        SELECT *,
            CASE WHEN json_valid(photos) THEN json_extract(photos, '$[0]') END AS photo,
            CASE WHEN json_exists(photo, '$.big') THEN photo -> '$.big' ELSE photo -> '$.url' END AS link
        FROM (SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), '') FROM cards)
    )
),
first_map AS (SELECT * FROM map_rows QUALIFY row_id = min(row_id) OVER (PARTITION BY barcode)),
first_product AS (SELECT * FROM product_rows QUALIFY row_id = min(row_id) OVER (PARTITION BY qr)),
first_card AS (SELECT * FROM card_rows QUALIFY row_id = min(row_id) OVER (PARTITION BY nmid)),
edits AS (
    SELECT nmid, row_id, updated_at, coalesce(description, '') AS description,
        coalesce(photos[1].big, photos[1].url, '') AS photo_link
    FROM card_feed
    WHERE nmid <> '' AND updated_at IS NOT NULL
),
tab_headers AS (
    SELECT workbook, tab_name, min(row_id) AS header_row_id, arg_min(cells, row_id) AS header
    FROM sheet_rows
    GROUP BY ALL
),
tab_rows AS (
    SELECT * FROM sheet_rows JOIN tab_headers USING (workbook, tab_name) WHERE row_id > header_row_id
),
parsed_lines AS (
    SELECT * EXCLUDE (rr_dt), rr_dt AS day_cell,
        CASE WHEN regexp_full_match(rr_dt, '(?s)\d{4}-\d\d-\d\d([T ].*)?') AND rr_dt NOT LIKE '0000%'
            THEN try_cast(left(rr_dt, 10) AS DATE) END AS rr_dt,
        [
            CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
            FOR cell IN [replace(raw, ',', '.') FOR raw IN [retail_amount, ppvz_for_pay, ppvz_spp_prc]]
        ] AS amounts
    FROM text_lines
),
lines AS (
    SELECT * EXCLUDE (amounts), amounts[1] AS retail, amounts[2] AS pay, amounts[3] AS spp,
        DATE '1970-01-01' + floor(epoch(loaded_at) / 86400)::INTEGER AS load_day,
        supplier_oper_name = 'Продажа' AS is_sale,
        supplier_oper_name = 'Возврат' AS is_return,
        supplier_oper_name = 'Логистика' AS is_logistics,
        is_sale OR is_return AS is_trade,
        is_trade OR is_logistics AS is_reported,
        CASE WHEN retail > 0 THEN (1 - pay / retail) * 100 ELSE 0 END AS rate,
        CASE WHEN is_sale THEN retail - pay WHEN is_return THEN pay - retail
            WHEN is_logistics THEN -pay ELSE 0 END AS contribution,
        CASE WHEN is_trade THEN rate END AS trade_rate,
        CASE WHEN is_trade THEN spp END AS trade_spp
    FROM parsed_lines
),
anchor AS (SELECT max(rr_dt) AS anchor_day FROM lines),
period_days AS (
    SELECT (FROM anchor) - n::INTEGER AS rr_dt, 30 - n AS day_no FROM range(30) AS t(n)
    WHERE rr_dt IS NOT NULL
),
dated_lines AS (SELECT *, (FROM anchor) - rr_dt AS age FROM lines WHERE is_reported AND rr_dt IS NOT NULL),
kept_lines AS (SELECT * FROM dated_lines WHERE age < 30),
-- Kept lines once per map row; an unmapped line stays in the first and drops out of the second.
barcode_lines AS (
    SELECT k.*, m.row_id AS map_row_id, m.qr FROM kept_lines k LEFT JOIN map_rows m USING (barcode)
),
product_lines AS (SELECT * FROM barcode_lines WHERE qr IS NOT NULL),
first_lines AS (SELECT * FROM kept_lines QUALIFY row_id = min(row_id) OVER (PARTITION BY barcode)),
barcode_facts AS (
    SELECT l.barcode, m.qr, p.create_date, p.se, p.product_type, p.product, p.link_photo, l.nm_id,
        c.nmid, s.subject_name, l.sa_name, c.created_at, c.updated_at, c.photo_link
    FROM first_lines l
    JOIN (SELECT nm_id, arg_min(subject_name, row_id) AS subject_name FROM kept_lines GROUP BY ALL) s
        ON s.nm_id = l.nm_id
    LEFT JOIN first_card c ON c.nmid = l.nm_id
    LEFT JOIN first_map m ON m.barcode = l.barcode
    LEFT JOIN first_product p ON p.qr = m.qr
)
