SELECT *,
       CASE WHEN NOT ends_with(object_key, '.csv000') THEN NULL
            WHEN contains(object_key, 'shipment-info') THEN 'ShipmentUpdates'
            WHEN contains(object_key, 'customer-invoices') THEN 'CustomerInvoices'
            WHEN contains(object_key, 'shipment-milestone') THEN 'Milestone' END AS event_type
FROM diff_feed
