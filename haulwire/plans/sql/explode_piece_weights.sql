SELECT pk_order_no, 'weighed' AS expansion, (generate_subscripts(piece_weights, 1) - 1)::INT AS piece_no, housebill,
       unnest(piece_weights) AS piece_kg
FROM shipment_header
UNION ALL
SELECT pk_order_no, 'weighed', -1, housebill, NULL FROM shipment_header WHERE coalesce(len(piece_weights), 0) = 0
UNION ALL
SELECT pk_order_no, 'declared', unnest(range(pieces))::INT, housebill, NULL FROM shipment_header
