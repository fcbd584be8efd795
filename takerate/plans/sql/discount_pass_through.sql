WITH sales AS (FROM dated_lines WHERE is_sale AND retail > 0 AND pay IS NOT NULL AND spp IS NOT NULL),
fits AS (
    SELECT subject_name, count(*) AS n_lines, covar_pop(rate, spp) / var_pop(spp) AS slope,
        avg(rate) - slope * avg(spp) AS intercept
    FROM sales
    GROUP BY subject_name
    HAVING n_lines >= 10 AND count(DISTINCT spp) >= 2
)
SELECT fits.*, sqrt(avg(pow(rate - intercept - slope * spp, 2))) AS rmse
FROM fits JOIN sales USING (subject_name)
GROUP BY ALL
