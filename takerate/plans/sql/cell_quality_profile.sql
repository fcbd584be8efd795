WITH cells AS (
    SELECT load_day, 'rr_dt' AS column_name, day_cell AS cell, rr_dt IS NULL AS lost FROM lines
    UNION ALL SELECT load_day, 'retail_amount', retail_amount, retail IS NULL FROM lines
    UNION ALL SELECT load_day, 'ppvz_for_pay', ppvz_for_pay, pay IS NULL FROM lines
    UNION ALL SELECT load_day, 'ppvz_spp_prc', ppvz_spp_prc, spp IS NULL FROM lines
),
offenders AS (
    SELECT load_day, column_name, cell AS top_unreadable
    FROM cells
    WHERE lost AND cell <> ''
    GROUP BY load_day, column_name, cell
    QUALIFY row_number() OVER (PARTITION BY load_day, column_name ORDER BY count(*) DESC, cell) = 1
)
SELECT load_day, column_name, count(*) AS n_cells, count(*) FILTER (cell = '') AS n_blank,
    count(*) FILTER (lost AND cell <> '') AS n_unreadable, top_unreadable
FROM cells LEFT JOIN offenders USING (load_day, column_name)
GROUP BY ALL
