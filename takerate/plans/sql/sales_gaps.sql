SELECT barcode, rr_dt + 1 AS gap_start, gap_end, (gap_end - rr_dt)::INTEGER AS n_days, is_open
FROM (
    SELECT barcode, rr_dt, coalesce(lead(rr_dt) OVER by_day - 1, (FROM anchor)) AS gap_end,
        lead(rr_dt) OVER by_day IS NULL AS is_open
    FROM (SELECT DISTINCT barcode, rr_dt FROM dated_lines WHERE is_sale AND barcode <> '')
    WINDOW by_day AS (PARTITION BY barcode ORDER BY rr_dt)
)
WHERE n_days >= 7
