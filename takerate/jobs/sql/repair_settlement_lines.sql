WITH sole_barcodes AS (
    SELECT ltrim(trim(barcode, ' '), '0') AS core, min(barcode) AS sole_barcode
    FROM map_rows
    WHERE core <> ''
    GROUP BY core
    HAVING count(DISTINCT barcode) = 1
),
second_readings AS (
    SELECT lines.*, coalesce(sole_barcode, barcode) AS new_barcode,
        CASE translate(lower(trim(supplier_oper_name, ' ')), 'acop', 'асор')
            WHEN 'продажа' THEN 'Продажа' WHEN 'возврат' THEN 'Возврат' WHEN 'логистика' THEN 'Логистика'
            ELSE supplier_oper_name END AS new_type,
        CASE WHEN regexp_full_match(day_cell, '\d\d\.\d\d\.\d{4}') AND day_cell NOT LIKE '%0000'
            THEN try_strptime(day_cell, '%d.%m.%Y')::DATE END AS new_day,
        [
            regexp_replace(replace(replace(raw, ' ', ''), chr(160), ''), '[₽%]$', '')
            FOR raw IN [retail_amount, ppvz_for_pay, ppvz_spp_prc]
        ] AS bare_cells,
        [
            CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
            FOR cell IN [
                replace(bare, ',', if(contains(string_split(bare, ',')[-1], '.'), '', '.')) FOR bare IN bare_cells
            ]
        ] AS new_amounts
    FROM lines LEFT JOIN sole_barcodes ON core = ltrim(trim(barcode, ' '), '0')
)
SELECT row_id, new_barcode AS barcode, new_type AS supplier_oper_name, coalesce(l.rr_dt, new_day) AS rr_dt,
    coalesce(l.retail, new_amounts[1]) AS retail,
    coalesce(l.pay, new_amounts[2]) AS pay,
    coalesce(l.spp, new_amounts[3]) AS spp,
    concat_ws(
        ',',
        CASE WHEN new_barcode <> l.barcode THEN 'barcode' END,
        CASE WHEN new_type <> l.supplier_oper_name THEN 'supplier_oper_name' END,
        CASE WHEN new_day IS NOT NULL THEN 'rr_dt' END,
        CASE WHEN l.retail IS NULL AND new_amounts[1] IS NOT NULL THEN 'retail' END,
        CASE WHEN l.pay IS NULL AND new_amounts[2] IS NOT NULL THEN 'pay' END,
        CASE WHEN l.spp IS NULL AND new_amounts[3] IS NOT NULL THEN 'spp' END
    ) AS repaired
FROM second_readings l
