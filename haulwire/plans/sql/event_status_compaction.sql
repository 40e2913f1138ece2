SELECT id, sequence_no, fk_order_no, tracking_no, customer_id, payload, delivery_status,
       count(*) OVER history AS versions, min(created_at) OVER history AS first_created_at
FROM (SELECT DISTINCT * FROM event_status_changes)
WINDOW history AS (PARTITION BY id)
QUALIFY sequence_no = max(sequence_no) OVER history AND event_name <> 'REMOVE'
