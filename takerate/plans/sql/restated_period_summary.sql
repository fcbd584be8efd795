WITH timed AS (
    SELECT *, epoch_us(loaded_at) <= epoch_us(max(loaded_at) OVER ()) - 168 * 3600000000 AS is_early
    FROM lines
),
early_anchor AS (SELECT max(rr_dt) FROM timed WHERE is_early)
SELECT barcode, count(*) FILTER (NOT is_early) AS n_late,
    coalesce(sum(contribution) FILTER (is_early), 0) AS commission_before,
    coalesce(sum(contribution), 0) AS commission_after,
    coalesce(avg(trade_rate) FILTER (is_early), 0) AS rk_before,
    coalesce(avg(trade_rate), 0) AS rk_after
FROM timed LEFT JOIN map_rows USING (barcode)
WHERE is_reported AND (FROM early_anchor) - rr_dt BETWEEN 0 AND 29
GROUP BY barcode
HAVING n_late > 0
