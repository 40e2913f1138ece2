WITH orders AS (
    SELECT pk_order_no, [x FOR x IN piece_weights IF isfinite(x)] AS w, list_position(w, list_min(w)) AS lightest
    FROM shipment_header
)
SELECT pk_order_no,
       [w[s + 1 : s + 4] FOR s IN range(0, len(w), 4)] AS pallets,
       [[w[s + tier] FOR s IN range(0, len(w), 4)] FOR tier IN range(1, len(w[1:4]) + 1)] AS tiers,
       [list_sum(w[1 : s + 4]) FOR s IN range(0, len(w), 4)] AS loaded_kg,
       [w[i] FOR i IN range(1, len(w) + 1) IF i <> lightest] AS without_lightest,
       CASE WHEN len(w) > 0 THEN [list_min(w) + (list_max(w) - list_min(w)) * k / 4 FOR k IN range(5)] END
           AS weight_class_edges
FROM orders
