WITH series AS (
    SELECT ordered_at, row_number() OVER w AS place,
           last_value(CASE WHEN NOT isnan(weight_kg) THEN pk_order_no END IGNORE NULLS) OVER w AS last_order_no,
           last_value(CASE WHEN NOT isnan(weight_kg) THEN weight_kg END IGNORE NULLS) OVER w AS last_weight_kg
    FROM {{headers}}
    WHERE ordered_at IS NOT NULL
    WINDOW w AS (ORDER BY ordered_at, pk_order_no)
    QUALIFY ordered_at IS DISTINCT FROM lead(ordered_at) OVER w
)
SELECT sequence_no, coalesce(b.place, 0) AS orders_before, coalesce(t.place, 0) AS orders_through,
       t.last_order_no, t.last_weight_kg
FROM {{milestone_records}}
ASOF LEFT JOIN series b ON created_at > b.ordered_at
ASOF LEFT JOIN series t ON created_at >= t.ordered_at
