SELECT pk_order_no, count(sequence_no) AS records, max(event_time) AS latest_event
FROM shipment_header LEFT JOIN {{milestone_records}} ON fk_order_no = pk_order_no
GROUP BY ALL
