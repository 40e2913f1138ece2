SELECT sequence_no, (place - 1)::INT AS piece_no, id,
       regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS customer_id,
       full_payload_topic_arn AS topic_arn, payload AS message
FROM (SELECT DISTINCT * FROM event_status_changes) c
JOIN event_topics ON event_type = 'ShipmentAndMilestone',
     unnest(string_split(coalesce(c.customer_id, ''), ',')) WITH ORDINALITY AS pieces(piece, place)
WHERE delivery_status = 'Pending' AND {{json_object payload}} IS NOT NULL
