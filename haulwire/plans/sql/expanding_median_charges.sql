SELECT pk_order_no, quantile_cont(amount, 0.5) OVER (PARTITION BY bill_to_nbr ORDER BY place) AS median_so_far
FROM {{account_series}}
