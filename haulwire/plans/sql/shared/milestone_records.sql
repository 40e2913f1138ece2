WITH statuses(status_code, description, stop_sequence) AS (VALUES
    ('APU', 'PICK UP ATTEMPT', 1), ('SER', 'SHIPMENT EN ROUTE', 1), ('COB', 'INTRANSIT', 1),
    ('REF', 'SHIPMENT REFUSED', 1), ('APL', 'ONSITE', 1), ('WEB', 'NEW WEB SHIPMENT', 1),
    ('SOS', 'EMERGENCY WEATHER DELAY', 1), ('SDE', 'SHIPMENT DELAYED', 1), ('DGW', 'SHIPMENT DEPARTED GATEWAY', 1),
    ('TTC', 'LOADED', 1), ('NEW', 'NEW SHIPMENT', 1), ('SRS', 'SHIPMENT RETURNED TO SHIPPER', 1),
    ('TPC', 'TRANSFER TO PARTNER CARRIER', 1), ('PUP', 'PICKED UP', 1), ('CAN', 'CANCELLED', 1),
    ('OSD', 'SHIPMENT DAMAGED', 1), ('RCS', 'RECONSIGNED', 1), ('LOD', 'LOADED', 1),
    ('AAG', 'ARRIVED AT DESTINATION GATEWAY', 2), ('AAO', 'ARRIVED AT CARRIER DESTINATION', 2),
    ('AAD', 'ARRIVED AT DESTINATION', 2), ('OFD', 'OUT FOR DELIVERY', 2), ('ADL', 'DELIVERY ATTEMPTED', 2),
    ('DEL', 'DELIVERED', 2), ('ED', 'ESTIMATED DELIVERY', 2), ('APD', 'DELIVERY APPOINTMENT SCHEDULED', 2),
    ('DAR', 'DELIVERY APPOINTMENT REQUESTED', 2), ('HAW', 'HELD AT WAREHOUSE', 2),
    ('DAS', 'DELIVERY APPOINTMENT SECURED', 2)
),
records AS (
    SELECT sequence_no, event_name, timezone('UTC', created_at) AS created_at, new_image IS NULL AS no_image,
           new_image.fk_order_no.s AS fk_order_no, new_image.fk_order_status_id.s AS status_code,
           new_image.event_date_time.s AS event_date_time, new_image.process_state.s AS process_state,
           new_image.uuid.s AS uuid, count(*) AS copies
    FROM milestone_changes
    GROUP BY ALL
)
SELECT *, {{usable_time event_date_time}} AS event_time,
       CASE WHEN no_image THEN 'no_image'
            WHEN description IS NULL THEN 'unknown_status'
            WHEN event_date_time = '1900-01-01 00:00:00.000' THEN 'no_time'
            WHEN process_state IS DISTINCT FROM 'Not Processed' THEN 'other_state'
            ELSE 'process' END AS verdict
FROM records LEFT JOIN statuses USING (status_code)
