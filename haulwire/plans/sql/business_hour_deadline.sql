WITH days AS (
    SELECT pk_order_no, ordered_at, ordered_at::DATE + unnest(range(10))::INT AS d FROM {{headers}}
),
shifts AS (
    SELECT pk_order_no, d + INTERVAL 17 HOUR AS closes,
           sum(greatest(epoch_us(closes) - epoch_us(greatest(ordered_at, d + INTERVAL 9 HOUR)), 0))
               OVER (PARTITION BY pk_order_no ORDER BY d) - 12 * 3600000000 AS beyond
    FROM days
    WHERE {{is_business_day d}}
),
deadlines AS (
    SELECT pk_order_no, min(closes - to_microseconds(beyond::BIGINT)) AS due_at FROM shifts WHERE beyond > 0 GROUP BY ALL
)
SELECT pk_order_no, due_at,
       printf('P%dDT%dH%dM', day(due_at - ordered_at), hour(due_at - ordered_at), minute(due_at - ordered_at))
           || regexp_replace(printf('%.6f', microsecond(due_at - ordered_at) / 1e6), '\.?0*$', '') || 'S' AS time_allowed
FROM {{headers}} LEFT JOIN deadlines USING (pk_order_no)
