WITH changes AS (SELECT DISTINCT * FROM event_status_changes)
SELECT p.sequence_no, p.id, p.created_at AS pending_at, min(d.sequence_no) AS delivered_sequence_no,
       arg_min((epoch_us(d.created_at) - epoch_us(p.created_at)) // 1000000, d.sequence_no) AS latency_seconds
FROM changes p
LEFT JOIN changes d ON d.id = p.id AND d.delivery_status = 'Delivered' AND d.sequence_no > p.sequence_no
    AND epoch_us(d.created_at) - epoch_us(p.created_at) BETWEEN 0 AND 3600000000
WHERE p.delivery_status = 'Pending'
GROUP BY ALL
