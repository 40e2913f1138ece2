WITH accounts AS (SELECT bill_to_nbr, source_system, count(*) AS feed_rows FROM diff_feed GROUP BY ALL)
SELECT coalesce(bill_to_nbr, cust_nbr) AS bill_to_nbr, coalesce(a.source_system, t.source_system) AS source_system,
       feed_rows, token_seq, id AS customer_id,
       CASE WHEN token_seq IS NULL THEN 'left_only' WHEN feed_rows IS NULL THEN 'right_only' ELSE 'both' END
           AS merge_side
FROM accounts a
FULL JOIN api_token t ON bill_to_nbr IS NOT DISTINCT FROM cust_nbr
    AND a.source_system IS NOT DISTINCT FROM t.source_system
