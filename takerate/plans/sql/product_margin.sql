WITH costed AS (
    SELECT qr, pay, is_logistics, is_trade, is_sale::INTEGER - is_return::INTEGER AS units,
        replace(cost_price, ',', '.') AS cell,
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS cost
    FROM kept_lines JOIN first_map USING (barcode)
)
SELECT qr, sum(units)::BIGINT AS net_units, coalesce(sum(units * pay), 0) AS net_payout,
    coalesce(sum(pay) FILTER (is_logistics), 0) AS logistics_cost,
    coalesce(sum(units * cost), 0) AS goods_cost,
    net_payout - logistics_cost - goods_cost AS margin,
    count(*) FILTER (is_trade AND cost IS NULL) AS n_uncosted
FROM costed
GROUP BY qr
