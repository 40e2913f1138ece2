WITH ranked AS (
    SELECT pk_order_no, service_level, if(charges IS NULL, NULL, 0) AS shown, rank() OVER w AS low,
           count(*) OVER w AS high, dense_rank() OVER w AS dense,
           row_number() OVER (PARTITION BY service_level ORDER BY charges NULLS LAST, pk_order_no) AS place,
           count(charges) OVER (PARTITION BY service_level) AS n, (rank() OVER top + count(*) OVER top) / 2 AS from_top
    FROM shipment_header
    WHERE service_level IS NOT NULL
    WINDOW w AS (PARTITION BY service_level ORDER BY charges NULLS LAST),
           top AS (PARTITION BY service_level ORDER BY charges NULLS FIRST)
)
SELECT pk_order_no, service_level, low + shown AS rank_min, high + shown AS rank_max,
       (low + high) / 2 + shown AS rank_average, place + shown AS rank_first, dense + shown AS rank_dense,
       rank_average / n AS rank_pct, (low + high) / 2 AS rank_nulls_bottom, from_top AS rank_nulls_top
FROM ranked
