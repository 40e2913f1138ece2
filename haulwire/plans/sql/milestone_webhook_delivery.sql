SELECT sequence_no, customer_id, uuid AS id, housebill AS tracking_no, status_code,
       full_payload_topic_arn AS topic_arn, endpoint, count(*) AS copies
FROM {{milestone_lookups}}
JOIN entitlements ON house_bill_number = housebill
JOIN subscriptions USING (customer_id)
JOIN event_topics USING (event_type)
WHERE complete AND event_type = 'ShipmentAndMilestone' AND subscription_preference = 'fullPayload'
GROUP BY ALL
