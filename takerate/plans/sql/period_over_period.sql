WITH periods AS (
    SELECT qr, age < 30 AS is_now, coalesce(sum(contribution), 0) AS commission,
        coalesce(avg(trade_rate), 0) AS rk
    FROM dated_lines JOIN map_rows USING (barcode)
    WHERE age < 60
    GROUP BY ALL
)
SELECT qr, CASE WHEN b.qr IS NULL THEN 'new' WHEN n.qr IS NULL THEN 'lost' ELSE 'both' END AS status,
    n.commission AS commission_now, b.commission AS commission_before,
    n.rk AS rk_now, b.rk AS rk_before
FROM (FROM periods WHERE is_now) n FULL JOIN (FROM periods WHERE NOT is_now) b USING (qr)
