WITH firsts AS (
    SELECT * FROM shipment_addresses
    QUALIFY address_seq = min(address_seq) OVER (PARTITION BY fk_order_no, address_type)
)
SELECT r.*, pk_order_no, housebill, eta_date_time, s AS shipper, c AS consignee,
       CASE stop_sequence WHEN 1 THEN s ELSE c END AS stop,
       coalesce(r.fk_order_no <> '' AND event_date_time <> '' AND uuid <> '' AND housebill <> ''
                AND eta_date_time <> '' AND s.company_name <> ''
                AND s.city <> '' AND s.state_cd <> '' AND s.zip <> '' AND s.country_cd <> ''
                AND c.city <> '' AND c.state_cd <> '' AND c.zip <> '' AND c.country_cd <> '', false) AS complete,
       EXISTS (FROM entitlements WHERE house_bill_number = housebill) AS entitled
FROM {{milestone_records}} r
LEFT JOIN shipment_header ON pk_order_no = r.fk_order_no
LEFT JOIN firsts s ON s.fk_order_no = r.fk_order_no AND s.address_type = 'shipper'
LEFT JOIN firsts c ON c.fk_order_no = r.fk_order_no AND c.address_type = 'consignee'
WHERE verdict = 'process'
