WITH members AS (
    SELECT request_seq, customer_id, op,
           {{json_string body -> 'EventType'}} AS event_type,
           {{json_string body -> 'Endpoint'}} AS endpoint,
           {{json_string body -> 'SharedSecret'}} AS secret,
           {{json_string body -> 'Preference'}} AS preference
    FROM (SELECT *, {{json_object request_body}} AS body FROM registry_requests)
),
judged AS (
    SELECT *, event_type IN (SELECT event_type FROM event_topics) AS known,
           CASE WHEN op = 'register' AND customer_id <> 'admin' THEN 'denied'
                WHEN event_type IS NULL THEN 'invalid_body'
                WHEN op = 'register' THEN NULL
                WHEN endpoint IS NULL THEN 'invalid_body'
                WHEN op = 'subscribe' AND (secret IS NULL OR coalesce(preference, '') NOT IN ('fullPayload', 'Change'))
                    THEN 'invalid_body'
                WHEN NOT regexp_full_match(endpoint, 'https://[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+(:[0-9]+)?([/?#][!-~]*)?')
                    THEN 'invalid_endpoint' END AS refusal
    FROM members
)
SELECT *, request_seq = min(request_seq) OVER (PARTITION BY op, customer_id, event_type, refusal) AS is_first
FROM judged
