SELECT pk_order_no, ordered_at, service_level, housebill, charges, instructions
FROM {{headers}}
WHERE service_level IN ('EXPRESS', 'OVERNIGHT') AND ordered_at >= DATE '2024-06-01' AND ordered_at < DATE '2024-09-01'
