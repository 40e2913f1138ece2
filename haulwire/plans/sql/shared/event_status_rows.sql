-- The status table without its processing time, and with no id for Error rows.
SELECT sequence_no, uuid AS id, fk_order_no, housebill AS tracking_no,
       (SELECT string_agg(coalesce(customer_id, ''), ',' ORDER BY coalesce(customer_id, ''))
        FROM entitlements WHERE house_bill_number = housebill) AS customer_id,
       'Pending' AS delivery_status
FROM {{milestone_lookups}}
WHERE complete AND entitled
QUALIFY sequence_no = max(sequence_no) OVER (PARTITION BY uuid)
UNION ALL
SELECT sequence_no, NULL, coalesce(fk_order_no, ''), 'No trackingNo', '', 'Error'
FROM {{milestone_lookups}}
WHERE NOT (complete AND entitled)
