SELECT sequence_no, uuid AS id, housebill AS trackingNo, shipper.company_name AS carrier, status_code AS statusCode,
       event_date_time AS lastUpdateDate,
       CASE eta_date_time WHEN '1900-01-01 00:00:00.000' THEN 'NA' ELSE eta_date_time END AS estimatedDeliveryDate,
       'NA' AS identifier, description AS statusDescription, 'dell' AS retailerMoniker,
       shipper.city AS originCity, shipper.state_cd AS originState, shipper.zip AS originZip,
       shipper.country_cd AS originCountryCode,
       consignee.city AS destCity, consignee.state_cd AS destState, consignee.zip AS destZip,
       consignee.country_cd AS destCountryCode,
       stop.city AS eventCity, stop.state_cd AS eventState, stop.zip AS eventZip, stop.country_cd AS eventCountryCode
FROM {{milestone_lookups}}
WHERE complete
