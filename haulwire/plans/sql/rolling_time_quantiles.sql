WITH frames AS (
    SELECT a.pk_order_no, count(b.amount) AS n, list(b.amount ORDER BY b.amount) FILTER (b.amount IS NOT NULL) AS v,
           0.75 * (n - 1) AS h
    FROM {{account_series}} a
    JOIN {{account_series}} b
      ON a.bill_to_nbr = b.bill_to_nbr AND b.place <= a.place AND b.ordered_at > a.ordered_at - INTERVAL 30 DAYS
    GROUP BY a.pk_order_no
)
SELECT pk_order_no, n, list_median(v) AS median_charges, low + (h - floor(h)) * (high - low) AS p75_linear,
       low AS p75_lower, high AS p75_higher, (low + high) / 2 AS p75_midpoint,
       v[round_even(h, 0)::INT + 1] AS p75_nearest
FROM (SELECT *, v[floor(h)::INT + 1] AS low, v[ceil(h)::INT + 1] AS high FROM frames)
