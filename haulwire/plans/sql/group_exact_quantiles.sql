WITH levels AS (
    SELECT service_level, list(charges::DOUBLE ORDER BY charges) AS v, count(*) AS n, unnest([25, 50, 75, 90, 99]) AS pct
    FROM shipment_header
    WHERE service_level IS NOT NULL AND charges IS NOT NULL
    GROUP BY service_level
)
SELECT service_level, pct, n, v[floor(h)::INT + 1] AS q_lower, v[ceil(h)::INT + 1] AS q_higher,
       (q_lower + q_higher) / 2 AS q_midpoint, q_lower + (h - floor(h)) * (q_higher - q_lower) AS q_linear,
       v[round_even(h, 0)::INT + 1] AS q_nearest
FROM (SELECT *, (n - 1) * pct / 100 AS h FROM levels)
