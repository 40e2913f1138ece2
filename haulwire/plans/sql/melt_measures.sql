WITH cells AS (
    SELECT pk_order_no, unnest(['pieces', 'weight_kg', 'volume_m3', 'charges']) AS measure_name, service_level,
           unnest([pieces::DOUBLE, weight_kg, volume_m3, charges::DOUBLE]) AS measure_value
    FROM shipment_header
)
FROM cells WHERE NOT isnan(measure_value)
