SELECT request_seq, r.customer_id, CASE WHEN refusal IS DISTINCT FROM 'invalid_body' THEN r.event_type END AS event_type,
       coalesce(refusal, CASE WHEN s.customer_id IS NOT NULL AND is_first THEN 'removed' ELSE 'not_found' END) AS outcome,
       CASE outcome WHEN 'removed' THEN 200 WHEN 'not_found' THEN 404 ELSE 400 END AS http_status,
       CASE outcome WHEN 'removed' THEN subscription_arn END AS subscription_arn
FROM {{requests}} r LEFT JOIN subscriptions s ON s.customer_id = r.customer_id AND s.event_type = r.event_type
WHERE op = 'unsubscribe'
