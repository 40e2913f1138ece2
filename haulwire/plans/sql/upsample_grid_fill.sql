WITH seen AS (
    SELECT origin_station, ordered_at AS t, arg_max(charges, pk_order_no) AS v
    FROM {{headers}}
    WHERE origin_station IS NOT NULL AND ordered_at IS NOT NULL AND charges IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT origin_station, unnest(generate_series(time_bucket(INTERVAL 6 HOUR, min(t)), max(t), INTERVAL 6 HOUR)) AS g
    FROM seen
    GROUP BY origin_station
)
SELECT grid.origin_station, g AS grid_time, CASE WHEN p.t = g THEN p.v END AS exact_value,
       CASE WHEN g <= p.t + INTERVAL 24 HOUR THEN p.v END AS forward_value, n.v AS backward_value,
       CASE WHEN g - p.t < n.t - g THEN p.v ELSE n.v END AS nearest_value,
       CASE WHEN p.t = g THEN p.v::DOUBLE ELSE p.v + (n.v - p.v) * epoch(g - p.t) / epoch(n.t - p.t) END AS interpolated
FROM grid
ASOF LEFT JOIN seen p ON p.origin_station = grid.origin_station AND g >= p.t
ASOF LEFT JOIN seen n ON n.origin_station = grid.origin_station AND g <= n.t
