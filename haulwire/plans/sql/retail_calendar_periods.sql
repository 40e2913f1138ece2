WITH year_ends AS (
    SELECT day::DATE AS year_end, lag(day::DATE) OVER (ORDER BY day) + 1 AS year_start
    FROM range(DATE '1800-01-01', DATE '2300-01-01', INTERVAL 1 DAY) days(day)
    WHERE isodow(day) = 6 AND strftime(day, '%m-%d') BETWEEN '01-28' AND '02-03'
),
days AS (
    SELECT o_orderkey, o_orderdate::DATE AS day FROM orders
)
SELECT o_orderkey, year_start, year_end, (day - year_start) // 7 + 1 AS fiscal_week,
       if(fiscal_week = 53, 4, (fiscal_week + 12) // 13) AS fiscal_quarter,
       CASE WHEN day(day) < 15 THEN day + (15 - day(day))::INT WHEN day < last_day(day) THEN last_day(day) ELSE day + 15 END
           AS billed_on
FROM days LEFT JOIN year_ends ON day BETWEEN year_start AND year_end
