SELECT pk_order_no, coalesce(level - 1, -1) AS service_code, row_number() OVER w - 1 AS row_no,
       count(*) OVER () - row_number() OVER w AS rows_after, (ntile(16) OVER w - 1)::INT AS chunk_no
FROM (SELECT *, list_position(['OVERNIGHT', 'EXPRESS', 'STANDARD', 'ECONOMY'], service_level) AS level FROM shipment_header)
WINDOW w AS (ORDER BY level NULLS LAST, charges DESC NULLS LAST, pk_order_no)
