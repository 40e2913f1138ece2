WITH shown AS (
    SELECT input_seq, 'FULL' AS sns_flag FROM {{prepared_feed}} WHERE record_type = 'NEW'
    UNION ALL
    SELECT input_seq, 'DIFF' FROM {{feed_steps}} WHERE step = last_step
)
SELECT p.customer_id, p.event_type, sns_flag,
       CASE WHEN s.customer_id IS NULL THEN 'not_subscribed'
            WHEN shared_secret IS NULL THEN 'no_secret'
            WHEN coalesce(subscription_preference, '') NOT IN ('fullPayload', 'Change') THEN 'unknown_preference'
            WHEN (subscription_preference = 'Change') <> (sns_flag = 'DIFF') THEN 'prefers_other_kind'
            WHEN endpoint IS NULL THEN 'no_endpoint'
            ELSE 'delivered' END AS fate,
       count(*) AS events
FROM shown JOIN {{prepared_feed}} p USING (input_seq)
LEFT JOIN subscriptions s ON s.customer_id = p.customer_id AND s.event_type = p.event_type
GROUP BY ALL
