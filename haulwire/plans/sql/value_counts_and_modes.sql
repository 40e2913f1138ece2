SELECT bill_to_nbr, order_status, count(*) AS row_count, count(*) / sum(count(*)) OVER account AS share,
       count(*) = max(count(*)) OVER account AS is_mode
FROM diff_feed
WHERE bill_to_nbr IS NOT NULL AND order_status IS NOT NULL
GROUP BY bill_to_nbr, order_status
WINDOW account AS (PARTITION BY bill_to_nbr)
