WITH days AS (SELECT DISTINCT o_orderdate::DATE AS d, DATE '2000-02-29' AS as_of FROM orders),
around AS (SELECT *, d + unnest(range(-40, 400))::INT AS c FROM days),
julian AS (
    SELECT *, (19 * (year(c) % 19) + 15) % 30 AS moon, (2 * (year(c) % 4) + 4 * (year(c) % 7) - moon + 34) % 7 AS to_sunday,
           make_date(year(c), 3, 22) + (moon + to_sunday + year(c) // 100 - year(c) // 400 - 2)::INT AS easter
    FROM around
),
ages AS (
    SELECT d, as_of, [m FOR m IN [date_diff('month', d, as_of), date_diff('month', d, as_of) - sign(as_of - d)]
                      IF sign(as_of - d) * (as_of - (d + to_months(m::INT))::DATE) >= 0][1]::INT AS months
    FROM days
),
anchors AS (
    SELECT d, first(c ORDER BY abs(c - d), c DESC) FILTER (c = last_day(c)) AS nearest_month_end,
           max(c) FILTER (c <= d AND isodow(c) <= 5 AND day(c) <= if(isodow(c) = 1, 3, 1)) AS business_month_start,
           min(c) FILTER (c > d AND c = easter) AS next_orthodox_easter
    FROM julian
    GROUP BY d
)
SELECT o_orderkey, months // 12 AS age_years, months % 12 AS age_months,
       (as_of - (d + to_months(months))::DATE)::INT AS age_days, anchors.* EXCLUDE (d)
FROM orders LEFT JOIN ages ON ages.d = o_orderdate::DATE LEFT JOIN anchors USING (d)
