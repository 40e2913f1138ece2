WITH totals AS (
    SELECT bill_to_nbr, date_trunc('quarter', ordered_at) AS quarter, sum(charges) AS total
    FROM {{account_series}}
    WHERE charges IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT bill_to_nbr, unnest(generate_series(min(quarter), max(quarter) + INTERVAL 2 MONTHS, INTERVAL 1 MONTH)) AS m
    FROM totals
    GROUP BY bill_to_nbr
),
placed AS (
    SELECT months.bill_to_nbr, m, 12 * year(m) + month(m) AS x, if(month(m) % 3 = 1, total, NULL) AS at_start,
           if(month(m) % 3 = 0, total, NULL) AS at_end, if(at_end IS NULL, NULL, {'x': x, 'y': at_end::DOUBLE}) AS point
    FROM months LEFT JOIN totals ON months.bill_to_nbr = totals.bill_to_nbr AND quarter = date_trunc('quarter', m)
),
filled AS (
    SELECT *, last(at_start IGNORE NULLS) OVER account AS carried_forward,
           first(at_end IGNORE NULLS) OVER (account ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS carried_back,
           last(point IGNORE NULLS) OVER account AS a,
           first(point IGNORE NULLS) OVER (account ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
    FROM placed
    WINDOW account AS (PARTITION BY bill_to_nbr ORDER BY m)
)
SELECT bill_to_nbr, m::DATE AS month_start, last_day(m) AS month_end, at_start, at_end, carried_forward, carried_back,
       coalesce(at_end::DOUBLE, a.y + (b.y - a.y) * (x - a.x) / (b.x - a.x)) AS interpolated
FROM filled
