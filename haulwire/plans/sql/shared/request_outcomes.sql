WITH RECURSIVE calls AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, event_type ORDER BY request_seq) AS call_no
    FROM {{requests}}
    WHERE op IN ('subscribe', 'unsubscribe') AND refusal IS NULL
),
before_call AS (
    SELECT c.customer_id, c.event_type, call_no, s.customer_id IS NOT NULL AS held
    FROM calls c LEFT JOIN subscriptions s ON s.customer_id = c.customer_id AND s.event_type = c.event_type
    WHERE call_no = 1
    UNION ALL
    SELECT customer_id, event_type, call_no + 1, op = 'subscribe' AND (held OR known)
    FROM before_call JOIN calls USING (customer_id, event_type, call_no)
)
SELECT request_seq, op, customer_id, event_type, preference, endpoint,
       CASE WHEN op = 'unsubscribe' THEN if(held, 'removed', 'not_found')
            WHEN held THEN 'already_exists'
            WHEN known THEN 'added'
            ELSE 'unknown_event_type' END AS outcome
FROM before_call JOIN calls USING (customer_id, event_type, call_no)
UNION ALL
SELECT request_seq, op, customer_id, event_type, preference, endpoint, refusal
FROM {{requests}}
WHERE op IN ('subscribe', 'unsubscribe') AND refusal IS NOT NULL
