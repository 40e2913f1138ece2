WITH log AS {{milestone_records}}
SELECT pk_order_no, housebill, bill_to_nbr
FROM shipment_header
WHERE EXISTS (FROM log WHERE fk_order_no = pk_order_no AND status_code = 'PUP')
  AND NOT EXISTS (FROM log WHERE fk_order_no = pk_order_no AND status_code IN ('DEL', 'CAN'))
