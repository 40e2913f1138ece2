SELECT request_seq, r.customer_id, CASE WHEN refusal IS DISTINCT FROM 'invalid_body' THEN r.event_type END AS event_type,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN s.customer_id IS NOT NULL OR (known AND NOT is_first) THEN 'already_exists'
            WHEN NOT known THEN 'unknown_event_type'
            ELSE 'added' END AS outcome,
       CASE outcome WHEN 'added' THEN 200 ELSE 400 END AS http_status
FROM {{requests}} r LEFT JOIN subscriptions s ON s.customer_id = r.customer_id AND s.event_type = r.event_type
WHERE op = 'subscribe'
