WITH steps AS (
    SELECT *, lag(amount) OVER w AS earlier, lead(amount) OVER w AS later,
           epoch(ordered_at - lag(ordered_at) OVER w) / 3600 AS hours, clock - lag(clock) OVER w AS jump
    FROM (SELECT *, hour(ordered_at) * 3600 + minute(ordered_at) * 60 + second(ordered_at) AS clock FROM {{account_series}})
    WHERE charges IS NOT NULL
    WINDOW w AS (PARTITION BY bill_to_nbr ORDER BY place)
)
SELECT pk_order_no, coalesce((later - earlier) / 2, later - amount, amount - earlier) AS gradient,
       coalesce(sum(hours * (amount + earlier) / 2) OVER w, 0) AS area,
       (first(clock) OVER w + coalesce(sum(jump - 86400 * sign(jump) * (abs(jump) > 43200)::INT) OVER w, 0))::BIGINT
           AS unwrapped_second
FROM steps
WINDOW w AS (PARTITION BY bill_to_nbr ORDER BY place)
