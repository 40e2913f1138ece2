SELECT 'diff_feed' AS source_table, input_seq AS source_seq, arrived_at AS seen_at, file_nbr AS order_no,
       order_status AS status_code, record_type, NULL::VARCHAR AS delivery_status
FROM diff_feed
UNION ALL
SELECT 'milestone_changes', sequence_no, created_at, new_image.fk_order_no.s, new_image.fk_order_status_id.s, NULL, NULL
FROM milestone_changes
UNION ALL
SELECT 'event_status_changes', sequence_no, created_at, fk_order_no, NULL, NULL, delivery_status
FROM event_status_changes
