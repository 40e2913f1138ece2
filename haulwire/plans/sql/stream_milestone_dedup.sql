-- Any record may stand for its event; a stream that is read in one batch picks the first.
SELECT fk_order_no, status_code, event_time, min(sequence_no) AS sequence_no
FROM {{milestone_records}}
WHERE fk_order_no <> '' AND status_code <> '' AND event_time IS NOT NULL
GROUP BY ALL
