SELECT unnest(['csv', 'json', 'parquet', 'orc']) AS file_format, * FROM warehouse_snapshots
