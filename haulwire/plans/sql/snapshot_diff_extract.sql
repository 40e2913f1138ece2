SELECT subject, snapshot_date, * EXCLUDE (subject, snapshot_date) FROM {{snapshot_diff}}
