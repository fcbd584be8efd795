SELECT workbook, coalesce(cells[list_position(header, 'qr')], '') AS qr,
    if(list_contains(header, 'create_date'), coalesce(cells[list_position(header, 'create_date')], ''), NULL)
        AS create_date,
    if(list_contains(header, 'se'), coalesce(cells[list_position(header, 'se')], ''), NULL)
        AS se,
    if(list_contains(header, 'product_type'), coalesce(cells[list_position(header, 'product_type')], ''), NULL)
        AS product_type,
    if(list_contains(header, 'product'), coalesce(cells[list_position(header, 'product')], ''), NULL)
        AS product,
    if(list_contains(header, 'link_photo'), coalesce(cells[list_position(header, 'link_photo')], ''), NULL)
        AS link_photo,
    CASE WHEN regexp_full_match(create_date, '\d\d\.\d\d\.\d{4}') AND create_date NOT LIKE '%0000'
        THEN try_strptime(create_date, '%d.%m.%Y')::DATE END AS created_on,
    count(*) OVER same_key AS n_rows
FROM tab_rows
WHERE tab_name = 'products' AND list_contains(header, 'qr')
WINDOW same_key AS (PARTITION BY workbook, qr)
QUALIFY row_id = min(row_id) OVER same_key
