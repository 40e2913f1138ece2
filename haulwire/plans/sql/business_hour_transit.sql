WITH trips AS (
    SELECT pk_order_no, least(ordered_at, delivered_at) AS a, greatest(ordered_at, delivered_at) AS b,
           if(delivered_at < ordered_at, -1, 1) AS direction
    FROM {{headers}}
    WHERE ordered_at IS NOT NULL AND delivered_at IS NOT NULL
),
days AS (SELECT *, a::DATE + unnest(range(b::DATE - a::DATE + 1))::INT AS d FROM trips)
SELECT pk_order_no,
       sum(direction * {{is_business_day d}}::INT
           * greatest(epoch(least(b, d + INTERVAL 17 HOUR) - greatest(a, d + INTERVAL 9 HOUR)), 0)) / 3600
           AS business_hours
FROM days
GROUP BY ALL
