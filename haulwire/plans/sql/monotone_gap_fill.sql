WITH series AS {{account_series}},
secants AS (
    SELECT bill_to_nbr, place, weight, place - lag(place) OVER w AS h0, lead(place) OVER w - place AS h1,
           (weight - lag(weight) OVER w) / h0 AS d0, (lead(weight) OVER w - weight) / h1 AS d1
    FROM series
    WHERE weight IS NOT NULL
    WINDOW w AS (PARTITION BY bill_to_nbr ORDER BY place)
),
knots AS (
    SELECT *, CASE WHEN d0 * d1 > 0 THEN 3 * (h0 + h1) / ((2 * h1 + h0) / d0 + (h1 + 2 * h0) / d1)
                   WHEN d0 * d1 <= 0 THEN 0 ELSE coalesce(d0, d1) END AS slope
    FROM secants
),
gaps AS (
    SELECT pk_order_no, s.bill_to_nbr, (s.place - a.place) / a.h1 AS t, a, b
    FROM series s JOIN knots a ON a.bill_to_nbr = s.bill_to_nbr AND s.place > a.place AND s.place < a.place + a.h1
    JOIN knots b ON b.bill_to_nbr = s.bill_to_nbr AND b.place = a.place + a.h1
)
SELECT pk_order_no, bill_to_nbr,
       (2 * t ** 3 - 3 * t ** 2 + 1) * a.weight + (t ** 3 - 2 * t ** 2 + t) * a.h1 * a.slope
           + (3 * t ** 2 - 2 * t ** 3) * b.weight + (t ** 3 - t ** 2) * a.h1 * b.slope AS filled_kg
FROM gaps
