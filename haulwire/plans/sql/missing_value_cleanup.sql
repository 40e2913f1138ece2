SELECT pk_order_no, len(present)::INT AS present_count, list_max(present) AS row_max,
       coalesce(nullif(pieces, 0), 1) AS clean_pieces,
       CASE WHEN isnan(weight_kg) THEN NULL WHEN weight_kg < 1 THEN 1 WHEN weight_kg > 5000 THEN 5000 ELSE weight_kg END
           AS clean_weight,
       coalesce({{finite volume_m3}}, 0) AS clean_volume, CASE WHEN charges >= 0 THEN charges END AS clean_charges,
       CASE service_level WHEN 'express' THEN 'EXPRESS' WHEN 'CHARTER' THEN 'OVERNIGHT'
            ELSE coalesce(service_level, 'NA') END AS clean_level
FROM (
    SELECT *, [v FOR v IN [pieces::DOUBLE, weight_kg, volume_m3, charges::DOUBLE] IF NOT isnan(v)] AS present
    FROM shipment_header
)
WHERE len(present) >= 3
