SELECT workbook, tab_name, row_no, col_no::INTEGER AS col_no, coalesce(header[col_no], '') AS header,
    coalesce(cells[col_no], '') AS cell
FROM (
    SELECT *, row_number() OVER (PARTITION BY workbook ORDER BY row_id) AS row_no,
        generate_subscripts(header, 1) AS col_no
    FROM tab_rows
    WHERE header_row_id IN (SELECT min(row_id) FROM sheet_rows GROUP BY workbook)
)
