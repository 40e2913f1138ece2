WITH days AS (SELECT DISTINCT o_orderdate::DATE AS d FROM orders),
later AS (SELECT d, d + unnest(range(1, 400))::INT AS c FROM days),
computus AS (
    SELECT *, year(c) % 19 AS golden, year(c) // 100 AS century, year(c) % 100 AS rest,
           (19 * golden + century - century // 4 - (century - (century + 8) // 25 + 1) // 3 + 15) % 30 AS moon,
           (32 + 2 * (century % 4) + 2 * (rest // 4) - moon - rest % 4) % 7 AS to_sunday,
           make_date(year(c), 3, 22)
               + (moon + to_sunday - 7 * ((golden + 11 * moon + 22 * to_sunday) // 451))::INT AS easter
    FROM later
),
offsets AS (
    SELECT d, (d + INTERVAL 1 MONTH)::DATE AS plus_month, min(c) FILTER (c = last_day(c)) AS next_month_end,
           min(c) FILTER (isodow(c) <= 5 AND quarter(c + if(isodow(c) = 5, 3, 1)) <> quarter(c))
               AS next_business_quarter_end,
           min(c) FILTER (isodow(c) = 5 AND day(c) BETWEEN 15 AND 21) AS next_third_friday,
           min(c) FILTER (c = easter) AS next_easter, min(c - 1) FILTER (isodow(c) = 2) AS monday_on_or_after,
           date_diff('month', d, DATE '2025-02-28')::INT AS months_to_cutoff
    FROM computus
    GROUP BY d
)
SELECT o_orderkey, offsets.* EXCLUDE (d) FROM orders LEFT JOIN offsets ON d = o_orderdate::DATE
