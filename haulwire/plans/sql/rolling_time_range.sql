WITH series AS {{account_series}},
pairs AS (
    SELECT a.pk_order_no, b.charges, b.ordered_at > a.ordered_at - INTERVAL 7 DAY AS inside, b.place < a.place AS earlier
    FROM series a JOIN series b USING (bill_to_nbr)
    WHERE b.place <= a.place AND b.ordered_at >= a.ordered_at - INTERVAL 7 DAY
)
SELECT pk_order_no, count(charges) FILTER (inside) AS n_right, sum(charges) FILTER (inside) AS sum_right,
       sum(charges) AS sum_both, sum(charges) FILTER (inside AND earlier) AS sum_neither,
       sum(charges) FILTER (earlier) AS sum_left
FROM pairs
GROUP BY ALL
