WITH failed AS (
    SELECT sequence_no, coalesce(fk_order_no, '') AS fk_order_no,
           CASE WHEN coalesce(fk_order_no, '') = '' THEN 'missing_order_no'
                WHEN pk_order_no IS NULL THEN 'missing_header'
                WHEN coalesce(event_date_time, '') = '' OR coalesce(housebill, '') = ''
                     OR shipper.address_seq IS NULL OR consignee.address_seq IS NULL THEN 'missing_mandatory'
                WHEN NOT complete THEN 'invalid_payload'
                ELSE 'no_customer' END AS reason,
           MAP {'id': uuid, 'carrier': shipper.company_name, 'estimatedDeliveryDate': eta_date_time,
                'originCity': shipper.city, 'originState': shipper.state_cd, 'originZip': shipper.zip,
                'originCountryCode': shipper.country_cd,
                'destCity': consignee.city, 'destState': consignee.state_cd, 'destZip': consignee.zip,
                'destCountryCode': consignee.country_cd,
                'eventCity': coalesce(stop.city, 'Unknown'), 'eventState': coalesce(stop.state_cd, 'Unknown'),
                'eventZip': coalesce(stop.zip, 'Unknown'),
                'eventCountryCode': coalesce(stop.country_cd, 'Unknown')} AS fields
    FROM {{milestone_lookups}}
    WHERE NOT (complete AND entitled)
)
SELECT sequence_no, fk_order_no, reason,
       list_sort([field.key FOR field IN map_entries(fields)
                  IF reason = 'invalid_payload' AND coalesce(field.value, '') = '']) AS invalid_fields
FROM failed
