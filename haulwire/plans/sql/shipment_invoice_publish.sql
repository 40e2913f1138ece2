WITH changed AS (SELECT input_seq, list(field_name ORDER BY field_no) AS fields FROM {{feed_changes}} GROUP BY ALL)
SELECT input_seq, sns_flag, object_key, event_type, id, file_nbr, customer_id,
       CASE sns_flag WHEN 'DIFF' THEN coalesce(fields, []) END AS changed_fields, topic_arn
FROM {{feed_events}} LEFT JOIN changed USING (input_seq)
WHERE event_type <> 'Milestone'
