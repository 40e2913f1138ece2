SELECT snapshot_date, * EXCLUDE (snapshot_date)
FROM {{snapshot_diff}} d
WHERE subject IN ('shipment-info', 'customer-invoices', 'shipment-milestone')
  AND snapshot_date = (SELECT max(snapshot_date) FROM warehouse_snapshots w WHERE w.subject = d.subject)
