WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY barcode, attribute, cell) AS n
    FROM (
        SELECT barcode, row_id, 'nm_id' AS attribute, nm_id AS cell FROM kept_lines
        UNION ALL SELECT barcode, row_id, 'sa_name', sa_name FROM kept_lines
        UNION ALL SELECT barcode, row_id, 'subject_name', subject_name FROM kept_lines
    )
)
SELECT barcode, attribute, count(DISTINCT cell) AS n_values, arg_min(cell, row_id) AS first_seen,
    arg_max(cell, row_id) AS last_seen, first(cell ORDER BY n DESC, cell) AS commonest
FROM cells
GROUP BY barcode, attribute
HAVING n_values > 1
