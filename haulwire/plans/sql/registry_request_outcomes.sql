SELECT request_seq, op, customer_id, event_type, outcome,
       CASE WHEN outcome IN ('added', 'removed') THEN 200 WHEN outcome = 'not_found' THEN 404 ELSE 400 END AS http_status
FROM {{request_outcomes}}
