SELECT pk_order_no, (level = 'ECONOMY')::INT AS level_economy, (level = 'STANDARD')::INT AS level_standard,
       (level = 'EXPRESS')::INT AS level_express, (level = 'OVERNIGHT')::INT AS level_overnight,
       (level NOT IN ('ECONOMY', 'STANDARD', 'EXPRESS', 'OVERNIGHT'))::INT AS level_missing,
       contains(codes, '|LIFTGATE|')::INT AS has_liftgate, contains(codes, '|INSIDE|')::INT AS has_inside,
       contains(codes, '|RESIDENTIAL|')::INT AS has_residential, contains(codes, '|APPOINTMENT|')::INT AS has_appointment
FROM (SELECT *, coalesce(service_level, '') AS level, concat('|', accessorials, '|') AS codes FROM shipment_header)
