WITH paths AS (
    SELECT object_key, file_nbr, [first(previous.order_status ORDER BY step)] || list(order_status ORDER BY step) AS path
    FROM {{feed_steps}}
    GROUP BY ALL
)
SELECT input_seq, sns_flag, object_key, id, file_nbr, customer_id, x12_cd, x12_event_desc,
       CASE sns_flag WHEN 'DIFF' THEN path END AS status_path, topic_arn
FROM {{feed_events}} LEFT JOIN paths USING (object_key, file_nbr)
WHERE event_type = 'Milestone'
