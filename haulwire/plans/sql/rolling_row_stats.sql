WITH frames AS (
    SELECT pk_order_no, count(weight) OVER (w ROWS 6 PRECEDING) AS n,
           CASE WHEN n >= 3 THEN list_sort(list(weight) OVER (w ROWS 6 PRECEDING), 'ASC', 'NULLS LAST') END AS v,
           list(weight) OVER (w ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS around,
           sum(weight) OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS forward_total
    FROM {{account_series}}
    WINDOW w AS (PARTITION BY bill_to_nbr ORDER BY place)
)
SELECT pk_order_no, n::INT AS n, list_sum(v) AS total, list_avg(v) AS mean, list_min(v) AS smallest,
       list_max(v) AS largest, list_median(v) AS middle, v[3 * (n - 1) // 4 + 1] AS p75_lower,
       list_stddev_samp(v) AS sample_std, sample_std / sqrt(greatest(n - 1, 1)) AS sem,
       CASE WHEN list_count(around) = 5 THEN list_avg(around) END AS centred_mean, forward_total
FROM frames
