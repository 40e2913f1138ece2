WITH series AS (
    SELECT *, count(amount + weight) OVER (PARTITION BY bill_to_nbr ORDER BY place) AS seen FROM {{account_series}}
),
history AS (
    SELECT a.pk_order_no, b.amount AS x, b.weight AS y, 0.75 ** (a.place - b.place) AS w,
           0.75 ** (a.seen - b.seen) AS skipping, 0.5 ** (epoch(a.ordered_at - b.ordered_at) / 86400 / 30) AS timed,
           if(b.seen = 1, 1, 0.25) * skipping AS recursed
    FROM series a JOIN series b ON a.bill_to_nbr = b.bill_to_nbr AND b.place <= a.place
    WHERE b.amount + b.weight IS NOT NULL
),
centred AS (
    SELECT *, x - sum(w * x) OVER o / sum(w) OVER o AS dx, y - sum(w * y) OVER o / sum(w) OVER o AS dy
    FROM history
    WINDOW o AS (PARTITION BY pk_order_no)
)
SELECT pk_order_no, sum(w * x) / sum(w) AS mean_adjusted, sum(skipping * x) / sum(skipping) AS mean_skipping,
       sum(timed * x) / sum(timed) AS mean_timed, sum(recursed * x) AS mean_recursive,
       CASE WHEN count(x) > 1 THEN sum(w * dx * dx) * sum(w) / (sum(w) ** 2 - sum(w * w)) END AS ew_variance,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN sum(w * dx * dy) / sqrt(sum(w * dx * dx) * sum(w * dy * dy)) END AS ew_correlation
FROM series LEFT JOIN centred USING (pk_order_no)
GROUP BY ALL
