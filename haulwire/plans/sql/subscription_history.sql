WITH outcomes AS {{request_outcomes}},
held AS (
    SELECT customer_id, event_type, subscription_preference, endpoint, NULL::BIGINT AS added_by FROM subscriptions
    UNION ALL
    SELECT customer_id, event_type, preference, endpoint, request_seq FROM outcomes WHERE outcome = 'added'
)
SELECT *, (SELECT min(request_seq)
           FROM outcomes o
           WHERE outcome = 'removed' AND o.customer_id = held.customer_id AND o.event_type = held.event_type
             AND (added_by IS NULL OR request_seq > added_by)) AS removed_by
FROM held
