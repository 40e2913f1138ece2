WITH trips AS (SELECT pk_order_no, ordered_at::DATE AS a, delivered_at::DATE AS b FROM {{headers}} WHERE a IS NOT NULL),
days AS (SELECT *, least(a, b) + unnest(range(greatest(a, b) - least(a, b) + 30))::INT AS d FROM trips)
SELECT pk_order_no, bool_or(d = a) AS ordered_on_business_day,
       CASE WHEN b IS NOT NULL THEN count(*) FILTER (d >= a AND d < b) - count(*) FILTER (d >= b AND d < a) END::INT
           AS business_days,
       (list(d ORDER BY d) FILTER (d >= a))[6] AS due_day
FROM days
WHERE {{is_business_day d}}
GROUP BY pk_order_no, b
