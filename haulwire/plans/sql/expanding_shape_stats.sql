WITH history AS (
    SELECT pk_order_no, list(amount) FILTER (amount IS NOT NULL) OVER so_far AS amounts, avg(amount) OVER so_far AS mean,
           count(amount) OVER so_far AS n
    FROM {{account_series}}
    WINDOW so_far AS (PARTITION BY bill_to_nbr ORDER BY place)
),
sums AS (
    SELECT *, list_min(amounts) < list_max(amounts) AS varies, list_sum([(x - mean) ** 2 FOR x IN amounts]) AS s2,
           list_sum([(x - mean) ** 3 FOR x IN amounts]) AS s3, list_sum([(x - mean) ** 4 FOR x IN amounts]) AS s4
    FROM history
)
SELECT pk_order_no, n,
       CASE WHEN n >= 3 AND varies THEN {{skew}} END AS skew,
       CASE WHEN n >= 4 AND varies THEN {{kurtosis}} END AS kurt
FROM sums
