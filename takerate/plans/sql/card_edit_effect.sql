SELECT nmid, edit_day,
    count(*) FILTER (edit_day - rr_dt BETWEEN 1 AND 7) AS sales_before,
    count(*) FILTER (rr_dt - edit_day BETWEEN 1 AND 7) AS sales_after,
    avg(rate) FILTER (edit_day - rr_dt BETWEEN 1 AND 7) AS rk_before,
    avg(rate) FILTER (rr_dt - edit_day BETWEEN 1 AND 7) AS rk_after
FROM (
    SELECT DISTINCT nmid, DATE '1970-01-01' + floor(epoch(updated_at) / 86400)::INTEGER AS edit_day
    FROM edits
)
LEFT JOIN (FROM dated_lines WHERE is_sale) ON nm_id = nmid
GROUP BY nmid, edit_day
