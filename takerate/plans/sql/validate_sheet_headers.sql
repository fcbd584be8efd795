WITH expected AS (
    SELECT workbook, unnest(['operations', 'match', 'products', 'cards']) AS tab_name,
        unnest([
            ['barcode', 'nm_id', 'sa_name', 'subject_name', 'supplier_oper_name', 'rr_dt',
                'retail_amount', 'ppvz_for_pay', 'ppvz_spp_prc'],
            ['barcode', 'qr'],
            ['qr', 'create_date', 'se', 'product_type', 'product', 'link_photo'],
            ['nmID', 'createdAt', 'updatedAt', 'photos']
        ]) AS required
    FROM (SELECT DISTINCT workbook FROM sheet_rows)
),
checked AS (
    SELECT workbook, tab_name, header,
        array_to_string([name FOR name IN required IF list_position(header, name) IS NULL], ',')
            AS missing_columns,
        array_to_string([name FOR name IN required IF len([h FOR h IN header IF h = name]) > 1], ',')
            AS repeated_columns,
        coalesce(n_rows, 0) AS n_rows, coalesce(n_ragged, 0) AS n_ragged
    FROM expected
    LEFT JOIN tab_headers USING (workbook, tab_name)
    LEFT JOIN (
        SELECT workbook, tab_name, count(*) AS n_rows,
            count(*) FILTER (len(cells) <> len(header)) AS n_ragged
        FROM tab_rows
        GROUP BY ALL
    ) USING (workbook, tab_name)
)
SELECT workbook, tab_name,
    CASE
        WHEN header IS NULL THEN 'no_tab'
        WHEN missing_columns <> '' THEN 'missing_columns'
        WHEN repeated_columns <> '' THEN 'repeated_columns'
        WHEN n_rows = 0 THEN 'no_rows'
        ELSE 'ok'
    END AS status,
    missing_columns, repeated_columns, n_rows, n_ragged
FROM checked
