WITH steps AS (
    SELECT customer_id, event_type, subscription_preference, endpoint, NULL::BIGINT AS request_seq, 'subscribe' AS op
    FROM subscriptions
    UNION ALL
    SELECT customer_id, event_type, preference, endpoint, request_seq, op
    FROM {{requests}}
    WHERE refusal IS NULL AND (op = 'unsubscribe' OR (op = 'subscribe' AND known))
),
effective AS (
    SELECT * FROM steps
    QUALIFY op IS DISTINCT FROM lag(op) OVER (PARTITION BY customer_id, event_type ORDER BY request_seq NULLS FIRST)
)
SELECT customer_id, event_type, subscription_preference, endpoint, request_seq AS added_by
FROM effective
QUALIFY row_number() OVER (PARTITION BY customer_id, event_type ORDER BY request_seq DESC NULLS LAST) = 1
    AND op = 'subscribe'
