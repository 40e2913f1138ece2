WITH used AS (FROM shipment_header WHERE service_level IS NOT NULL AND isfinite(weight_kg)),
curve AS (
    SELECT service_level, avg(weight_kg) AS x, avg(charges) AS y
    FROM used
    WHERE charges IS NOT NULL
    GROUP BY service_level, floor(weight_kg / 50)
)
SELECT pk_order_no, u.service_level,
       coalesce(a.y + (b.y - a.y) * (weight_kg - a.x) / (b.x - a.x), a.y, b.y) AS usual_charges
FROM used u
ASOF LEFT JOIN curve a ON a.service_level = u.service_level AND weight_kg >= a.x
ASOF LEFT JOIN curve b ON b.service_level = u.service_level AND weight_kg < b.x
