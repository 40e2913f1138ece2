WITH shown AS (
    SELECT input_seq, 'FULL' AS sns_flag FROM {{prepared_feed}} WHERE record_type = 'NEW'
    UNION ALL
    SELECT input_seq, 'DIFF' FROM {{feed_steps}} WHERE step = last_step
)
SELECT p.*, sns_flag, s.* EXCLUDE (customer_id, event_type),
       CASE sns_flag WHEN 'FULL' THEN full_payload_topic_arn ELSE event_payload_topic_arn END AS topic_arn,
       subscription_preference = CASE sns_flag WHEN 'FULL' THEN 'fullPayload' ELSE 'Change' END AS wanted
FROM shown JOIN {{prepared_feed}} p USING (input_seq)
JOIN subscriptions s ON s.customer_id = p.customer_id AND s.event_type = p.event_type
LEFT JOIN event_topics t ON t.event_type = p.event_type
WHERE shared_secret IS NOT NULL
