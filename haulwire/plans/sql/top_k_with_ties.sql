WITH used AS (SELECT pk_order_no, bill_to_nbr, charges FROM shipment_header WHERE charges IS NOT NULL)
SELECT 'largest_overall' AS selection, * FROM used QUALIFY rank() OVER (ORDER BY charges DESC) <= 100
UNION ALL
SELECT 'largest_per_account', * FROM used WHERE bill_to_nbr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bill_to_nbr ORDER BY charges DESC, pk_order_no) <= 3
UNION ALL
SELECT 'smallest_per_account', * FROM used WHERE bill_to_nbr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bill_to_nbr ORDER BY charges, pk_order_no DESC) <= 3
