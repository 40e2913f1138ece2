WITH sides AS (
    SELECT fk_order_no, list(a ORDER BY address_seq) FILTER (address_type = 'shipper') AS s,
           list(a ORDER BY address_seq) FILTER (address_type = 'consignee') AS c
    FROM shipment_addresses a
    WHERE address_type IN ('shipper', 'consignee')
    GROUP BY ALL
)
SELECT fk_order_no, s[1].company_name AS shipper_name, s[1].city AS shipper_city, s[1].zip AS shipper_zip,
       c[1].company_name AS consignee_name, c[1].city AS consignee_city, c[1].zip AS consignee_zip,
       greatest(len(s), len(c)) > 1 AS ambiguous
FROM sides
