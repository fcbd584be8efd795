WITH levels AS (
    SELECT subject_name, rr_dt, avg(rate + spp) AS level
    FROM dated_lines
    WHERE is_sale AND retail > 0 AND pay IS NOT NULL AND spp IS NOT NULL
    GROUP BY ALL
),
splits AS (
    SELECT subject_name, s.rr_dt AS change_day,
        count(*) FILTER (d.rr_dt < s.rr_dt) AS a, avg(d.level) FILTER (d.rr_dt < s.rr_dt) AS level_before,
        count(*) FILTER (d.rr_dt >= s.rr_dt) AS b, avg(d.level) FILTER (d.rr_dt >= s.rr_dt) AS level_after
    FROM levels s JOIN levels d USING (subject_name)
    GROUP BY subject_name, s.rr_dt
)
SELECT subject_name, change_day, level_before, level_after
FROM splits
WHERE a >= 7 AND b >= 7
QUALIFY 1 = row_number() OVER (
    PARTITION BY subject_name
    ORDER BY round(a * b / (a + b) * pow(level_after - level_before, 2), 6) DESC, change_day
)
