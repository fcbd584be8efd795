SELECT row_id, barcode, subject_name, rr_dt, rate + spp AS total,
    median(rate + spp) OVER peers AS usual_total
FROM dated_lines
WHERE is_sale AND retail > 0 AND pay IS NOT NULL AND spp IS NOT NULL
WINDOW peers AS (PARTITION BY subject_name, rr_dt)
QUALIFY count(*) OVER peers >= 5 AND round(total - usual_total, 6) > 5
