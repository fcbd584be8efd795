SELECT nm_id, count(*) FILTER (is_sale) AS n_sales, count(*) FILTER (is_return) AS n_returns,
    coalesce(sum(retail) FILTER (is_sale), 0) AS revenue,
    coalesce(sum(retail - pay) FILTER (is_sale), 0) AS sale_commission,
    coalesce(sum(retail - pay) FILTER (is_return), 0) AS return_commission,
    coalesce(sum(pay) FILTER (is_logistics), 0) AS logistics_cost,
    n_returns / nullif(n_sales, 0) AS return_ratio,
    CASE WHEN round(revenue, 2) > 0 THEN logistics_cost / revenue END AS logistics_share
FROM kept_lines
GROUP BY nm_id
