SELECT rr_dt,
    (SELECT coalesce(sum(contribution), 0) FROM kept_lines k WHERE k.rr_dt = b.rr_dt) AS line_total,
    coalesce(sum(contribution), 0) AS barcode_total,
    coalesce(sum(contribution) FILTER (b.qr IS NULL), 0) AS unmapped_total,
    coalesce(sum(contribution) FILTER (b.qr IS NOT NULL AND p.qr IS NULL), 0) AS unknown_total,
    coalesce(sum(contribution) FILTER (p.qr IS NOT NULL), 0) AS qr_total
FROM barcode_lines b LEFT JOIN first_product p ON p.qr = b.qr
GROUP BY rr_dt
