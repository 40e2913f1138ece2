WITH points AS (
    SELECT *, CASE WHEN weight IS NOT NULL THEN {'v': weight, 'i': place, 't': epoch_us(ordered_at)} END AS known
    FROM {{account_series}}
),
around AS (
    SELECT *, last_value(known IGNORE NULLS) OVER (PARTITION BY bill_to_nbr ORDER BY place) AS p,
           last_value(known IGNORE NULLS) OVER (PARTITION BY bill_to_nbr ORDER BY place DESC) AS n
    FROM points
)
SELECT pk_order_no, CASE WHEN place - p.i <= 2 THEN p.v END AS filled_forward,
       CASE WHEN n.i - place <= 2 THEN n.v END AS filled_backward,
       CASE WHEN weight IS NOT NULL OR n IS NULL THEN p.v
            ELSE p.v + (n.v - p.v) * (place - p.i) / (n.i - p.i) END AS by_position,
       CASE WHEN n IS NULL THEN p.v WHEN p.t = n.t THEN n.v
            ELSE p.v + (n.v - p.v) * (epoch_us(ordered_at) - p.t) / (n.t - p.t) END AS by_time
FROM around
