SELECT row_id, day_cell, rr_dt,
    CASE WHEN day_cell = '' THEN 'undated' WHEN rr_dt IS NULL THEN 'malformed_date' END AS fault
FROM lines
