SELECT * REPLACE (timezone('UTC', ordered_at) AS ordered_at, timezone('UTC', delivered_at) AS delivered_at)
FROM shipment_header
