SELECT supplier_oper_name, delay_days, count(*) AS n_lines, arrived_share
FROM (
    SELECT supplier_oper_name, (load_day - rr_dt)::INTEGER AS delay_days,
        cume_dist() OVER (PARTITION BY supplier_oper_name ORDER BY load_day - rr_dt) AS arrived_share
    FROM dated_lines
)
GROUP BY ALL
