WITH accounts AS (
    SELECT bill_to_nbr FROM shipment_header UNION SELECT bill_to_nbr FROM diff_feed UNION SELECT cust_nbr FROM api_token
)
SELECT bill_to_nbr,
       (SELECT nullif(count(*), 0) FROM shipment_header WHERE bill_to_nbr IS NOT DISTINCT FROM a.bill_to_nbr) AS orders,
       (SELECT sum(charges) FROM shipment_header WHERE bill_to_nbr IS NOT DISTINCT FROM a.bill_to_nbr) AS charges,
       (SELECT nullif(count(*), 0) FROM diff_feed WHERE bill_to_nbr IS NOT DISTINCT FROM a.bill_to_nbr) AS feed_records,
       (SELECT nullif(count(*), 0) FROM api_token WHERE cust_nbr IS NOT DISTINCT FROM a.bill_to_nbr) AS tokens
FROM accounts a
