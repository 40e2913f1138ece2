SELECT pk_order_no, avg(x) OVER w AS mean, var_samp(x) OVER w AS variance, covar_samp(x, y) OVER w AS covariance,
       CASE WHEN min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w THEN corr(x, y) OVER w END
           AS correlation
FROM (SELECT *, amount + 0 * weight AS x, weight + 0 * amount AS y FROM {{account_series}})
WINDOW w AS (PARTITION BY bill_to_nbr ORDER BY place)
