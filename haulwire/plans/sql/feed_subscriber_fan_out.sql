SELECT input_seq, sns_flag, event_type, file_nbr, customer_id, endpoint, subscription_arn
FROM {{feed_events}}
WHERE wanted
