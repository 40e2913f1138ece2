WITH changes AS (
    SELECT DISTINCT *,
           coalesce(delivery_status = 'Pending' AND {{json_object payload}} IS NOT NULL, false)
               AND EXISTS (FROM event_topics WHERE event_type = 'ShipmentAndMilestone') AS published
    FROM event_status_changes
)
SELECT id, sequence_no, tracking_no, customer_id, if(published, 'Delivered', delivery_status) AS delivery_status,
       sum(if(published, len(string_split(coalesce(customer_id, ''), ',')), 0)) OVER (PARTITION BY id)::BIGINT
           AS message_count
FROM changes
QUALIFY sequence_no = max(sequence_no) OVER (PARTITION BY id) AND event_name <> 'REMOVE'
