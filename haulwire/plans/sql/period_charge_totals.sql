WITH spread AS (
    SELECT *, unnest(['month', 'quarter', 'year']) AS period, unnest([1, 3, 12]) AS months
    FROM {{headers}}
    WHERE origin_station IS NOT NULL AND ordered_at IS NOT NULL
)
SELECT origin_station, period, date_trunc(period, ordered_at)::TIMESTAMP AS period_start,
       period_start + to_months(months) - INTERVAL 1 MICROSECOND AS period_end, count(*) AS orders,
       sum(charges) AS charges
FROM spread
GROUP BY ALL
