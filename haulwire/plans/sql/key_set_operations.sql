WITH a AS (SELECT housebill FROM shipment_header), b AS (SELECT house_bill_number FROM entitlements)
SELECT 'union' AS operation, * FROM (FROM a UNION FROM b)
UNION ALL SELECT 'intersection', * FROM (FROM a INTERSECT FROM b)
UNION ALL SELECT 'difference', * FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT 'symmetric_difference', * FROM ((FROM a EXCEPT FROM b) UNION (FROM b EXCEPT FROM a))
