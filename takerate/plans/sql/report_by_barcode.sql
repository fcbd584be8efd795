WITH described AS (
    SELECT qr, create_date, se, product_type, product, link_photo,
        '=IMAGE(INDIRECT("RC[-1]"; FALSE))' AS product_image, '' AS account,
        created_at, updated_at, barcode, nmid, subject_name, sa_name, photo_link,
        product_image AS card_image
    FROM (SELECT coalesce(COLUMNS(*), '') FROM barcode_facts)
),
summary AS (
    SELECT barcode,
        coalesce(sum(contribution), 0) AS commission_sum,
        coalesce(avg(trade_rate), 0) AS rk_avg,
        coalesce(avg(trade_spp), 0) AS spp_avg,
        coalesce(avg(trade_rate) + avg(trade_spp), 0) AS kvv
    FROM barcode_lines
    GROUP BY barcode
),
panel AS (
    SELECT barcode, rr_dt,
        coalesce(avg(trade_rate), 0) AS rk,
        coalesce(avg(trade_spp), 0) AS spp,
        coalesce(avg(trade_rate) + avg(trade_spp), 0) AS total
    FROM (SELECT barcode, unnest((SELECT list(rr_dt) FROM period_days)) AS rr_dt FROM kept_lines GROUP BY barcode)
    LEFT JOIN kept_lines USING (barcode, rr_dt)
    GROUP BY barcode, rr_dt
),
cells AS (
    SELECT barcode, rr_dt || unnest(['_RK', '_SPP', '_TOTAL']) AS label, unnest([rk, spp, total]) AS value
    FROM panel
)
SELECT *
FROM described
JOIN summary USING (barcode)
JOIN (PIVOT cells ON label USING first(value) GROUP BY barcode) USING (barcode)
ORDER BY barcode
