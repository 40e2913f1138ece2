WITH placed AS (
    SELECT bill_to_nbr, place - 1 AS row_no, pk_order_no AS placed FROM {{account_series}}
),
delivered AS (
    SELECT bill_to_nbr, row_number() OVER (PARTITION BY bill_to_nbr ORDER BY delivered_at, pk_order_no) - 1 AS row_no,
           pk_order_no AS delivered
    FROM shipment_header
    WHERE bill_to_nbr IS NOT NULL AND delivered_at IS NOT NULL
)
SELECT *, p.placed = d.delivered AS in_turn FROM placed p FULL JOIN delivered d USING (bill_to_nbr, row_no)
