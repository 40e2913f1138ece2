WITH series AS {{account_series}},
frames AS (
    SELECT a.pk_order_no, b.amount, b.amount - avg(b.amount) OVER (PARTITION BY a.pk_order_no) AS d,
           b.weight + 0 * b.amount AS x, b.amount + 0 * b.weight AS y
    FROM series a JOIN series b ON a.bill_to_nbr = b.bill_to_nbr AND b.place BETWEEN a.place - 19 AND a.place
),
sums AS (
    SELECT pk_order_no, count(x)::INT AS pair_count, CASE WHEN pair_count >= 5 THEN covar_samp(x, y) END AS covariance,
           CASE WHEN pair_count >= 5 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
           count(d) AS n, n >= 5 AND min(amount) < max(amount) AS shaped,
           sum(d ** 2) AS s2, sum(d ** 3) AS s3, sum(d ** 4) AS s4
    FROM frames
    GROUP BY pk_order_no
)
SELECT pk_order_no, pair_count, covariance, correlation,
       CASE WHEN shaped THEN {{skew}} END AS skew, CASE WHEN shaped THEN {{kurtosis}} END AS kurt
FROM sums
