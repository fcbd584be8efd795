WITH unmapped AS (
    SELECT barcode, arg_min(nm_id, row_id) AS nm_id, count(*) AS n_lines,
        coalesce(sum(contribution), 0) AS commission_sum
    FROM kept_lines ANTI JOIN map_rows USING (barcode)
    GROUP BY barcode
),
winners AS (
    SELECT nm_id, qr AS suggested_qr
    FROM kept_lines JOIN first_map USING (barcode)
    WHERE qr <> '' AND nm_id <> ''
    GROUP BY nm_id, qr
    QUALIFY row_number() OVER (PARTITION BY nm_id ORDER BY count(*) DESC, qr) = 1
)
SELECT * FROM unmapped LEFT JOIN winners USING (nm_id)
