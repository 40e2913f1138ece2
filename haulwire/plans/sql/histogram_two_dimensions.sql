WITH placed AS (
    SELECT least(floor(weight_kg / 25), 19) AS w, least(floor(charges / 100), 9) AS c, pk_order_no, pieces
    FROM shipment_header
    WHERE weight_kg BETWEEN 0 AND 500 AND charges BETWEEN 0 AND 1000
),
cells AS (
    SELECT i::INT AS weight_bin, j::INT AS charge_bin, count(pk_order_no) AS row_count,
           coalesce(sum(pieces), 0)::BIGINT AS piece_count
    FROM range(20) a(i) CROSS JOIN range(10) b(j) LEFT JOIN placed ON w = i AND c = j
    GROUP BY ALL
)
SELECT *, row_count / nullif(sum(row_count) OVER () * 2500, 0) AS density,
       sum(row_count) OVER (PARTITION BY weight_bin)::BIGINT AS weight_bin_count
FROM cells
