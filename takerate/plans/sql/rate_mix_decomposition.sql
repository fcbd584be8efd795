WITH periods AS (
    SELECT subject_name, barcode, age < 30 AS is_now, sum(retail) AS retail, sum(pay) AS pay
    FROM dated_lines
    WHERE is_sale AND age < 60 AND retail > 0 AND pay IS NOT NULL
    GROUP BY ALL
)
SELECT subject_name, count(*) AS n_barcodes,
    (1 - sum(b.pay) / sum(b.retail)) * 100 AS rate_before,
    sum((1 - n.pay / n.retail) * 100 * b.retail) / sum(b.retail) AS rate_same_mix,
    (1 - sum(n.pay) / sum(n.retail)) * 100 AS rate_now
FROM (FROM periods WHERE is_now) n JOIN (FROM periods WHERE NOT is_now) b USING (subject_name, barcode)
GROUP BY subject_name
