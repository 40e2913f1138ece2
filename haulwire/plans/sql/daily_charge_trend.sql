WITH days AS (
    SELECT bill_to_nbr, ordered_at::DATE AS order_day, sum(charges) AS charges
    FROM {{account_series}}
    WHERE charges IS NOT NULL
    GROUP BY ALL
),
neighbours AS (
    SELECT *, charges::DOUBLE AS y, lag(charges::DOUBLE) OVER account AS y0, lead(charges::DOUBLE) OVER account AS y2,
           order_day - lag(order_day) OVER account AS a, lead(order_day) OVER account - order_day AS b
    FROM days
    WINDOW account AS (PARTITION BY bill_to_nbr ORDER BY order_day)
)
SELECT bill_to_nbr, order_day, charges,
       coalesce((a * a * y2 + (b * b - a * a) * y - b * b * y0) / (a * b * (a + b)), (y - y0) / a, (y2 - y) / b)
           AS change_per_day
FROM neighbours
