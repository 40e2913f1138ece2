SELECT request_seq, CASE WHEN refusal IS NULL THEN r.event_type END AS event_type,
       coalesce(refusal, CASE WHEN known OR NOT is_first THEN 'already_exists' ELSE 'created' END) AS outcome,
       CASE outcome WHEN 'denied' THEN 403 WHEN 'invalid_body' THEN 400 WHEN 'created' THEN 200 ELSE 409 END
           AS http_status,
       CASE outcome WHEN 'created' THEN r.event_type || '_fullPayload' END AS full_payload_topic_name,
       CASE outcome WHEN 'created' THEN r.event_type || '_change' END AS event_payload_topic_name
FROM {{requests}} r
WHERE op = 'register'
