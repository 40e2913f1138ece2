SELECT pk_order_no, bill_to_nbr, avg(charges) OVER account AS account_mean,
       CASE WHEN min(charges) OVER account < max(charges) OVER account
            THEN (charges::DOUBLE - account_mean) / stddev_samp(charges) OVER account END AS z_score,
       CASE WHEN ordered_at IS NOT NULL
            THEN coalesce(sum(charges) OVER (PARTITION BY bill_to_nbr, date_trunc('month', ordered_at)), 0)
       END AS month_total
FROM {{headers}}
WHERE bill_to_nbr IS NOT NULL
WINDOW account AS (PARTITION BY bill_to_nbr)
QUALIFY count(charges) OVER account >= 5
