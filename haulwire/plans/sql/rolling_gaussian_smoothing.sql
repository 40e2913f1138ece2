WITH frames AS (
    SELECT pk_order_no, [exp(-(k ** 2) / 8) FOR k IN range(-3, 4)] AS bell,
           CASE WHEN count(amount) OVER seven = 7 THEN list(amount) OVER seven END AS frame,
           (lag(amount, 1, 0) OVER account + 2 * amount + lead(amount, 1, 0) OVER account) / 4 AS centred
    FROM {{account_series}}
    WINDOW account AS (PARTITION BY bill_to_nbr ORDER BY place), seven AS (account ROWS 6 PRECEDING)
),
means AS (
    SELECT *, list_sum([x * bell[i] FOR x, i IN frame]) / list_sum(bell) AS mean FROM frames
)
SELECT pk_order_no, mean,
       list_sum([(x - mean) ** 2 * bell[i] FOR x, i IN frame]) / list_sum(bell) * 7 / 6 AS variance, centred
FROM means
