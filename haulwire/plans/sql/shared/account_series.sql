SELECT *, {{finite weight_kg}} AS weight, charges::DOUBLE AS amount,
       row_number() OVER (PARTITION BY bill_to_nbr ORDER BY ordered_at, pk_order_no) AS place
FROM {{headers}}
WHERE bill_to_nbr IS NOT NULL AND ordered_at IS NOT NULL
