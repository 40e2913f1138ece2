WITH diff_feed AS (
    SELECT row_number() OVER (
               ORDER BY id NULLS FIRST, file_nbr NULLS FIRST, bill_to_nbr NULLS FIRST, source_system NULLS FIRST,
                        d.event_date NULLS FIRST, order_status NULLS FIRST, house_bill_nbr NULLS FIRST,
                        d.weight_kg NULLS FIRST, d.total_charges NULLS FIRST, remarks NULLS FIRST) AS input_seq,
           snapshot_date || '/' || subject || '.csv000' AS object_key, NULL AS arrived_at,
           id, file_nbr, bill_to_nbr, source_system, record_type,
           strftime(timezone('UTC', event_date), '%Y-%m-%d %H:%M:%S.%g') AS event_date, order_status, house_bill_nbr,
           weight_kg::VARCHAR AS weight_kg, total_charges::VARCHAR AS total_charges, remarks
    FROM {{snapshot_diff}} d
    WHERE subject IN ('shipment-info', 'customer-invoices', 'shipment-milestone')
)
SELECT object_key[:10]::DATE AS snapshot_date, event_type, customer_id, sns_flag,
       count(*) AS deliveries, count(DISTINCT file_nbr) AS files
FROM {{feed_events}}
WHERE wanted AND topic_arn IS NOT NULL
GROUP BY ALL
