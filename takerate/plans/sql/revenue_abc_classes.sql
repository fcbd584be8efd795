WITH earning AS (
    SELECT barcode, round(sum(CASE WHEN is_sale THEN retail ELSE -retail END), 2) AS net_revenue,
        coalesce(avg(rate), 0) AS rk_avg
    FROM kept_lines
    WHERE is_trade
    GROUP BY barcode
    HAVING net_revenue > 0
)
SELECT barcode, row_number() OVER ranking AS place, net_revenue,
    (sum(net_revenue) OVER ranking - net_revenue) / sum(net_revenue) OVER () AS share_before,
    CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class,
    rk_avg
FROM earning
WINDOW ranking AS (ORDER BY net_revenue DESC, barcode)
