WITH series AS {{account_series}}
SELECT a.pk_order_no, count(b.weight) AS n, min(b.weight) AS smallest, max(b.weight) AS largest, avg(b.weight) AS mean,
       stddev_samp(b.weight) AS sample_std
FROM series a JOIN series b USING (bill_to_nbr)
WHERE b.place <= a.place AND b.ordered_at > a.ordered_at - INTERVAL 7 DAY
GROUP BY ALL
